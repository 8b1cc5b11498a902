"""Token links and their counts over a corpus equal a plain loop over whole texts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from cargobay.llm import alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


# Made-up texts with blanks of every kind, letters outside ASCII, special tokens as text and a long one.
TEXTS = ["Hello world, it's  a test.\n\n  Indented line", "hello hello hello world", "", None, " ", "\n", "a\r\nb\t c d \x1c e",
         "naïve café ☃ 漢字 \U0001f600 é", "<|endoftext|> and </s> <s> text", "x▁y z", "\x00 nul", "ends with blanks  \n ",
         "the quick brown fox " * 400, "1234567 12,345.67 can't won't\n", "hello hello hello world", "　wide   line", "a  b   c    d"]


def plain(files, texts):
    """Tokens of whole texts, their groups and links, one step at a time."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    letters = alignment._printable_bytes()
    found = []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        parts_a = [bytes(letters[x] for x in a.id_to_token(i)) for i in ids_a]
        parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                   for i in ids_b]
        whole = (" " + text).encode() if text else b""
        if b"".join(parts_a) != whole or b"".join(parts_b) != whole:
            ids_a, ids_b, parts_a, parts_b = [], [], [], []
        owner_a = [i for i, x in enumerate(parts_a) for _ in x]
        owner_b = [i for i, x in enumerate(parts_b) for _ in x]
        links = sorted(set(zip(owner_a, owner_b)))
        groups, start_a, start_b = [], 0, 0
        for at in range(1, len(owner_a) + 1):
            if at == len(owner_a) or (owner_a[at] != owner_a[at - 1] and owner_b[at] != owner_b[at - 1]):
                end_a, end_b = owner_a[at - 1] + 1, owner_b[at - 1] + 1
                groups.append(",".join(map(str, ids_a[start_a:end_a])) + "|" + ",".join(map(str, ids_b[start_b:end_b])))
                start_a, start_b = end_a, end_b
        found.append((len(ids_a), len(ids_b), groups, [(ids_a[x], ids_b[y]) for x, y in links]))
    counts = Counter(p for x in found for p in x[3])
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    return counts, [(x[0], x[1], len(x[2]), len(x[3]), sum(counts[p] == best[p[1]] for p in x[3]), sum(counts[p] for p in x[3]),
                     ";".join(x[2])) for x in found]


def test_links_equal_a_plain_loop(llm_spark, files):
    rows = [(i if i != 5 else None, t, "clash", 1) for i, t in enumerate(TEXTS)]
    docs = llm_spark.createDataFrame(rows, "doc_id long, text string, pair string, block int").repartition(3)
    counts, want = plain(files, TEXTS)
    assert sorted(tuple(r)[1:] for r in alignment.align_tokens(docs, *files).collect()) == sorted(want)
    digests = {r.doc_id: r.groups for r in alignment.align_tokens(docs, *files, groups_as="sha256").collect()}
    assert digests[0] == hashlib.sha256(want[0][6].encode()).hexdigest() and digests[2] == digests[3] == ""
    _, index = alignment.index_links(docs, *files)
    found = alignment.pair_counts(index, 32_000).collect()
    assert {(r.a, r.b): r.n_links for r in found} == dict(counts)
    assert alignment.align_tokens(docs.limit(0), *files).count() == 0


def test_small_blocks_and_long_memories_change_nothing(files, monkeypatch):
    texts = [x.encode() for x in TEXTS if x]
    units = alignment.AlignedUnits(*files)
    once = units.texts(texts)
    monkeypatch.setattr(alignment, "CACHED_UNITS", 3)
    for i, text in enumerate(texts):
        counts, groups, _ = units.texts([text])
        assert (counts[0] == once[0][i]).all() and groups[0] == once[1][i]


def test_bitmaps_return_their_places():
    rng = np.random.default_rng(1)
    for width in (1, 15, 16, 17, 3000, 65_536):
        sets = [np.flatnonzero(rng.random(width) < share) for share in (0, 0.001, 0.05, 0.0625, 0.5, 1)]
        owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        packed = alignment.pack_bitmaps(owner, np.concatenate(sets).astype(np.uint16), len(sets), width)
        found, places = alignment.unpack_bitmaps(packed, np.full(len(sets), width))
        for i, x in enumerate(sets):
            assert (np.sort(places[found == i]) == x).all()
