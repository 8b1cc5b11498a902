"""Runs of repeated words equal those found by trying every period at every place."""

import random

import numpy as np

from cargobay.llm import runs


def plain_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def texts():
    """Made-up word sequences: random, nearly periodic, nested and touching repeats, Fibonacci and Thue-Morse words."""
    rng = random.Random(5)
    out = [[], [0], [0] * 11, [0] * 12, [0, 1] * 40 + [1, 0] * 40, [0, 0, 1] * 30 + [0, 1, 0] * 30,
           ([0] * 50 + [1]) * 4, (([0, 1] * 20 + [2]) * 3 + [3]) * 3, ([0, 0, 1] * 13 + [0]) * 2, [0] * 60 + [1] + [0] * 60]
    a, b = [0], [0, 1]
    for _ in range(12):
        a, b = b, b + a
    out.append(b)
    morse = [0]
    for _ in range(9):
        morse += [1 - x for x in morse]
    out.append(morse)
    for _ in range(400):
        size, letters = rng.randint(12, 260), rng.choice([2, 2, 3, 5, 40])
        text = [rng.randrange(letters) for _ in range(size)]
        for _ in range(rng.randint(0, 4)):
            at, period, times = rng.randrange(len(text)), rng.randint(1, 50), rng.randint(2, 12)
            text[at:at] = text[at:at + period] * times
        for _ in range(rng.randint(0, 2)):
            text[rng.randrange(len(text))] = 7
        out.append(text[:600])
    for period in (1, 2, 3, 5):
        for _ in range(60):
            root = [rng.randrange(2) for _ in range(period)]
            part = (root * 60)[rng.randrange(period):][:rng.randint(9 * period, 100)]
            out.append(part * rng.randint(2, 4) + part[:rng.randint(0, 30)])
    return out


def test_runs_equal_brute_force():
    some = texts()
    starts = np.concatenate([[0], np.cumsum([len(x) for x in some])])
    found = runs.find_runs(np.array([w for x in some for w in x]), starts)
    own = [[] for _ in some]
    for text, *run in found.tolist():
        own[text].append(tuple(run))
    for text, have in zip(some, own):
        assert have == plain_runs(text), text


def test_texts_lose_their_repeats(llm_spark):
    rows = [(1, "x " + "a b c\n" * 9 + "d"), (1, "x " + "a b c\n" * 9 + "d"), (None, "no repeats at all"), (3, None), (4, " \t\n"),
            (5, " ".join(str(i % 3000) for i in range(70_000)))]
    docs = llm_spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, runs int, n_words string")
    found = {r.doc_id: r for r in runs.periodic_runs(docs).collect()}
    assert runs.periodic_runs(docs).count() == len(rows)
    assert found[1].text == "x a b c d" and [tuple(r) for r in found[1].runs] == [(1, 27, 3)]
    assert found[None].text == "no repeats at all" and not found[None].runs
    assert (found[3].text, found[3].n_words, found[4].text) == ("", 0, "")
    assert found[5].text.count(" ") == 2999 and [tuple(r) for r in found[5].runs] == [(0, 70_000, 3000)]
    assert runs.periodic_runs(docs.limit(0)).count() == 0
