"""Repeated words in texts, against a version that tries every period at every place."""

import hashlib
from fractions import Fraction

import numpy as np
import pytest

from larkspur.llm import word_runs


def runs_of(words):
    """All runs, by comparing the words with themselves at every lag."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run, length = words[i:j + q], j + q - i
            if j > i and length >= max(6, 4 * q) and not any(run[d:] == run[:-d] for d in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {k for s, n, q in runs for k in range(s + q, s + n)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize("seed", range(5))
def test_every_run_is_found_once(seed):
    rng = np.random.default_rng(seed)
    for _ in range(200):
        texts = []
        for _ in range(rng.integers(0, 4)):
            kinds = rng.integers(1, 5)
            pattern = np.tile(rng.integers(0, kinds + 1, rng.integers(1, 9)), rng.integers(0, 8))
            texts.append(np.concatenate([rng.integers(0, kinds, rng.integers(0, 40)), pattern, rng.integers(0, kinds, 5)]))
        begins = np.cumsum([0, *map(len, texts)])
        codes = np.concatenate([*texts, np.zeros(0, int)]).astype(int)
        want = [(s + int(b), n, q) for t, b in zip(texts, begins) for s, n, q in runs_of(t.tolist())]
        assert [tuple(r) for r in word_runs.word_runs(codes, begins).tolist()] == want


def test_long_texts_with_few_different_words():
    bits = np.array([bin(i).count("1") & 1 for i in range(1 << 15)])  # no stretch comes three times in a row
    assert not len(word_runs.word_runs(bits, np.array([0, len(bits)])))
    tiled = np.tile(np.arange(3000), 50)
    assert word_runs.word_runs(tiled, np.array([0, len(tiled)])).tolist() == [[0, 150_000, 3000]]


def test_digests_of_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, " \n\t"), (4, "la " * 6 + "end"), (5, "x y\n" * 5 + "x z z z z z z"), (5, "la"),
             (None, "ä\xa0b " * 4 + "ä\xa0b ä\xa0b"), (6, "ha " * 1500), (7, "a b c d " * 3), (8, "la " * 6 + "end")]
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in texts], "doc_id long, text string, runs string, start int")
    got = [tuple(r) for r in word_runs.run_digests(docs).collect()]
    want = []
    for i, text in texts:
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = runs_of(words)
        s, n, q = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        digests = (hashlib.sha256(x.encode()).hexdigest() for x in (listed, collapsed(words, runs)))
        want.append((i, len(runs), s, n, q, 1000 * n // q if runs else None, *digests))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert word_runs.run_digests(docs.limit(0)).count() == 0
