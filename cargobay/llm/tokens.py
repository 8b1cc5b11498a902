"""Token ids of text batches, by a public tokenizer file."""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np

CACHED_WORDS = 690_000


class WordTokens(dict):
    """Token ids of words, each word encoded once while it is remembered.

    Serves tokenizers that never join text across white space. The dictionary
    gives each word a slot; slots point into one flat array of ids.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.lowers = "Lowercase" in str(json.loads(tokenizer_json).get("normalizer"))
        self.letters: dict[str, str] = {}
        self.marks: dict[str, list[int]] = {"": []}
        samples = ["able,", "über", "garçon.", "niño"]
        self.whole_words = [self._model_ids(x) for x in samples] == [self._encoder_ids(x) for x in samples]
        self._reset()

    def _encoder_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _model_ids(self, text: str) -> list[int]:
        """Ids of one word, straight from the merge model where nothing else would change or cut it.

        That holds for lower-case letters with at most one full stop or comma
        behind them, if the tokenizer keeps runs of letters whole.
        """
        core, mark = (text[:-1], text[-1]) if text[-1] in ".," else (text, "")
        if not (core.isalpha() and core == core.lower() and unicodedata.is_normalized("NFC", core)):
            return self._encoder_ids(text)
        if mark not in self.marks:
            self.marks[mark] = self._encoder_ids(mark)
        if not core.isascii():
            for letter in set(core).difference(self.letters):
                self.letters[letter] = "".join(x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letter))
            core = "".join([self.letters[x] for x in core])
        return [x.id for x in self.model.tokenize(core)] + self.marks[mark]

    def _reset(self) -> None:
        self.clear()
        self.new: list[bytes] = []
        self.ids = np.zeros(1 << 20, np.uint32)
        self.first = np.zeros(1 << 17, np.int64)
        self.count = np.zeros(1 << 17, np.int64)
        self.known = self.used = 0

    def __missing__(self, word: bytes) -> int:
        slot = self[word] = self.known + len(self.new)
        self.new.append(word)
        return slot

    def _encode_new(self) -> None:
        if not self.new:
            return
        ids_of = self._model_ids if self.whole_words else self._encoder_ids
        found = [ids_of(word.decode()) for word in self.new]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(counts.sum()))
        known = self.known + len(found)
        if known > len(self.first):
            self.first, self.count = (np.concatenate([x, np.zeros(known, np.int64)]) for x in (self.first, self.count))
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(flat), np.uint32)])
        self.ids[self.used:self.used + len(flat)] = flat
        self.count[self.known:known] = counts
        self.first[self.known:known] = self.used + np.cumsum(counts) - counts
        self.known, self.used, self.new = known, self.used + len(flat), []

    def folded(self, text: bytes) -> bytes:
        """The text in lower case (A-Z) if that leaves its ids as they are, so that fewer words differ.

        Special tokens are spelled exactly, and a few letters join a combining
        mark (U+0300 to U+036F, first bytes CC and CD) in one case only.
        """
        plain = self.lowers and not (b"<|" in text or b"\xcc" in text or b"\xcd" in text)
        return text.lower() if plain else text

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and how many each word has."""
        if self.known > CACHED_WORDS:
            self._reset()
        slots = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        self._encode_new()
        counts = self.count[slots]
        ends = np.cumsum(counts)
        at = np.repeat(self.first[slots] - (ends - counts), counts)
        at += np.arange(len(at))
        return self.ids[at], counts


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """The tokenizer of this worker process; tasks that follow reuse its words."""
    return WordTokens(tokenizer_json)
