"""A quality classifier that needs no labelled documents.

A few rough rules each vote good, bad or nothing on a document. How often they
agree shows how reliable each is: expectation-maximisation finds accuracies
that explain the votes on the whole collection best, and with them the chance
that a document is bad. These chances are the labels of a linear scorer over
hashed character shapes, repetition and words of abuse, which also judges documents that no
rule has an opinion on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.shingles import BASE, powers, span_hashes, text_bytes, word_spans
from larkspur.llm.workers import map_batches, slices
from larkspur.tables import read_table

# Each rule measures a share; above ``bad`` it votes bad, below ``good`` good, else not at all.
RULES = {
    "symbols": (0.04, 0.01),     # characters other than letters, digits, white space and usual punctuation
    "capitals": (0.35, 0.10),    # capitals among A-Z and a-z
    "repeated": (0.25, 0.05),    # three-word runs that occurred before in the document
    "echoed": (0.20, 0.03),      # words that repeat the one before
    "bare": (0.10, 0.01),        # words without letter or digit
    "marked": (0.10, 0.02),      # words that end in the same sign twice
    "insults": (0.002, 0.0002),  # words of abuse
    "kinds": (1.5, 1.5),         # different words of abuse
    "spread": (0.02, 0.001),     # sentences with abuse
}
# Rules from here on look at content. A text may be bad in form or in content, and rules
# of the one say nothing about the other.
CONTENT = 6
# Words that abuse people, in the languages of most web text.
INSULTS = (
    "arschloch", "asshole", "bastard", "bitch", "cabrón", "clown", "connard", "connasse", "cretin", "crétin",
    "degenerate", "disgusting", "dumb", "dumbass", "dummkopf", "enculé", "estúpido", "filthy", "freak", "fuck", "fucking",
    "garbage", "gilipollas", "hure", "idiot", "idiota", "idiote", "imbecile", "imbécil", "imbécile", "loser", "mierda",
    "moron", "pathetic", "pendejo", "puta", "retard", "salaud", "salope", "schlampe", "scum", "scumbag", "shit", "slut",
    "stupid", "subhuman", "trash", "vermin", "wanker", "whore", "wichser", "worthless",
)
_INSULT = r"\b(?:" + "|".join(INSULTS) + r")s?\b"
# Hash buckets of character shapes, and of words by how often they occur; last come the shares of the content rules.
SHAPES, REPEATS = 1 << 10, 16
FEATURES = SHAPES + REPEATS + len(RULES) - CONTENT
# Documents that the scorer is fitted on; votes are counted over all documents.
SAMPLE = 5000
# A document is rejected when it is bad with at least this chance.
REJECT = 0.5

# Kinds of bytes: white space, small letter (and all of non-ASCII text), capital, digit, punctuation, symbol.
SPACE, SMALL, CAPITAL, DIGIT, POINT, SYMBOL = range(6)
_KIND = np.full(256, SYMBOL, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = SPACE
_KIND[97:123] = _KIND[128:] = SMALL
_KIND[65:91] = CAPITAL
_KIND[48:58] = DIGIT
_KIND[list(b".,;:'\"!?()-/@+")] = POINT


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def measure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text the shares that the rules look at, and the scorer's features."""
    codes, offsets = text_bytes(texts)
    kinds = _KIND[codes]
    starts, ends, begins = word_spans(codes, offsets)
    hashes = span_hashes(codes, starts, ends)
    n_words = np.maximum(begins[1:] - begins[:-1], 1)
    capitals = _per_text(kinds == CAPITAL, offsets)
    small = _per_text((codes >= 97) & (codes < 123), offsets)
    solid = np.concatenate([[0], np.cumsum((kinds >= SMALL) & (kinds <= DIGIT), dtype=np.int64)])
    last = np.maximum(ends - 1, 0)
    before = np.maximum(ends - 2, 0)
    marked = (codes[last] == codes[before]) & (kinds[last] >= POINT) & (ends - starts > 2)
    shares = np.zeros((len(texts), len(RULES)))
    shares[:, 0] = _per_text(kinds == SYMBOL, offsets) / np.maximum(offsets[1:] - offsets[:-1], 1)
    shares[:, 1] = capitals / np.maximum(capitals + small, 1)
    echoed = np.concatenate([[False], hashes[1:] == hashes[:-1]])[:len(hashes)]
    shares[:, 3] = _per_text(echoed, begins) / n_words
    shares[:, 4] = _per_text(solid[ends] == solid[starts], begins) / n_words
    shares[:, 5] = _per_text(marked, begins) / n_words
    abusive = pc.fill_null(pc.match_substring_regex(texts, _INSULT, ignore_case=True), False)
    for i in np.flatnonzero(abusive.to_numpy(zero_copy_only=False)).tolist():
        text = texts[i].as_py().lower()
        insults, sentences = re.findall(_INSULT, text), re.split(r"[.!?\n]+", text)
        if len(insults) < 2:  # a single word may be a quotation, or meant as it says
            continue
        shares[i, CONTENT:] = (len(insults) / n_words[i], len(set(insults)),
                               sum(bool(re.search(_INSULT, s)) for s in sentences) / len(sentences))

    # Runs of four kinds; symbols and punctuation count as themselves.
    shape = np.where(kinds >= POINT, codes, kinds).astype(np.uint64)
    weights = powers(BASE, 5)
    runs = sum((shape[k:len(shape) - 3 + k] * weights[k + 1] for k in range(4)), np.zeros(1, np.uint64))
    buckets = (runs >> np.uint64(64 - SHAPES.bit_length() + 1)).astype(np.int64)
    three = hashes[:-2] * weights[1] + hashes[1:-1] * weights[2] + hashes[2:] * weights[3]
    features = np.zeros((len(texts), FEATURES), np.float32)
    for i, (a, b, c, d) in enumerate(zip(offsets[:-1], offsets[1:], begins[:-1], begins[1:])):
        if b - a >= 4:
            features[i, :SHAPES] = np.bincount(buckets[a:b - 3], minlength=SHAPES) / (b - a)
        if d - c >= 3:
            counts = np.unique(three[c:d - 2], return_counts=True)[1]
            shares[i, 2] = 1 - len(counts) / (d - c - 2)
            often = np.minimum(np.log2(counts).astype(np.int64), REPEATS - 1)
            features[i, SHAPES:SHAPES + REPEATS] = np.bincount(often, weights=counts, minlength=REPEATS) / (d - c - 2)
    features[:, SHAPES + REPEATS:] = np.minimum(shares[:, CONTENT:] / [bad for bad, _ in RULES.values()][CONTENT:], 1)
    return shares, np.sqrt(features)


def votes(shares: np.ndarray) -> np.ndarray:
    """Per text and rule: 2 for bad, 1 for good, 0 for no vote."""
    bad, good = np.array(list(RULES.values())).T
    return np.where(shares > bad, 2, np.where(shares < good, 1, 0))


def fit_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Per pattern of votes: the chance that such a document is bad.

    Expectation-maximisation over how each rule votes on good and on bad
    documents and how many are bad. It starts from the belief that a document
    with any bad vote is likely bad, since each rule looks at another fault.
    """
    bad = np.where((patterns == 2).any(axis=1), 0.8, 0.05)
    for _ in range(rounds):
        logs = []
        for chance in (1 - bad, bad):
            weight = chance * counts
            log = np.full(len(patterns), np.log(weight.sum() + 1.0))
            for rule in range(patterns.shape[1]):
                share = np.bincount(patterns[:, rule], weights=weight, minlength=3) + 0.1
                log += np.log(share / share.sum())[patterns[:, rule]]
            logs.append(log)
        bad = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))
    return bad


def fit_scorer(features: np.ndarray, chances: np.ndarray, rounds: int = 200, step: float = 0.05,
               ridge: float = 1e-4) -> np.ndarray:
    """Weights (and a constant, last) of a logistic scorer for soft labels, by
    gradient steps scaled per weight."""
    w, mean, square = np.zeros(features.shape[1] + 1, np.float32), 0.0, 0.0
    for t in range(1, rounds + 1):
        error = (1 / (1 + np.exp(-(features @ w[:-1] + w[-1]))) - chances).astype(np.float32)
        slope = np.append(features.T @ error / len(error) + ridge * w[:-1], error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w -= (step * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)).astype(np.float32)
    return w


@dataclass
class QualityModel:
    """The scorer's weights; ``chances`` has the rules' verdict for each pattern of votes."""

    weights: np.ndarray
    chances: dict[tuple[int, ...], float]

    def bad(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features @ self.weights[:-1] + self.weights[-1])))


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Patterns of votes in this task and their numbers."""
    places = 3 ** np.arange(len(RULES))
    found = np.zeros(3 ** len(RULES), np.int64)
    for batch in batches:
        for part in slices(iter([batch]), "text", 1 << 18):
            found += np.bincount(votes(measure(part.column("text"))[0]) @ places, minlength=len(found))
    used = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["pattern", "n"])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = 3 ** np.arange(len(RULES))
    for batch in slices(batches, "text", 1 << 18):
        shares, features = measure(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(votes(shares) @ places), pa.array([f.astype(np.float16).tobytes() for f in features], pa.binary())],
            ["pattern", "features"])


def train_quality_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        sample: int = SAMPLE) -> QualityModel | None:
    """Fit the rules' accuracies to all of ``docs`` and the scorer to up to ``sample``
    of them, the same ones on every run; none for an empty table."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = (map_batches(rows.select("text"), _votes, "pattern long, n long")
             .groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect())
    if not found:
        return None
    codes = np.array([r.pattern for r in found])
    patterns = codes[:, None] // 3 ** np.arange(len(RULES)) % 3
    counts = np.array([r.n for r in found])
    fine = np.prod([1 - fit_accuracies(p, counts) for p in (patterns[:, :CONTENT], patterns[:, CONTENT:])], axis=0)
    chances = dict(zip(codes.tolist(), (1 - fine).tolist()))
    chosen = rows.select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id").limit(sample).distinct()
    picked = rows.join(F.broadcast(chosen), "doc_id", "left_semi")  # ``sample`` ids at most
    # Where ids repeat, more rows have them; no more than ``sample`` come to the driver.
    got = map_batches(picked.select("text").limit(sample), _examples, "pattern long, features binary").collect()
    features = np.array([np.frombuffer(r.features, np.float16) for r in got], np.float32).reshape(-1, FEATURES)
    weights = (fit_scorer(features, np.array([chances[r.pattern] for r in got])) if got
               else np.zeros(FEATURES + 1))
    return QualityModel(weights, {tuple(p): chances[c] for p, c in zip(patterns.tolist(), codes.tolist())})


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 1 << 18):
        shares, features = measure(batch.column("text"))
        rules = [model.chances.get(tuple(v), 0.5) for v in votes(shares).tolist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(1 - model.bad(features), pa.float64()),
             pa.array(1 - np.array(rules), pa.float64())],
            ["doc_id", "quality", "rules_quality"])


def score_quality(docs: DataFrame, model: QualityModel | None = None, reject: float = REJECT,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, quality (0 to 1), what the rules alone say, and
    whether the document is kept. Without ``model`` one is trained on ``docs``.

    An empty or null text shows nothing bad and is judged like any other; null
    and repeated ids are kept, row for row.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    model = model or train_quality_model(docs, id_col, text_col) or QualityModel(np.zeros(FEATURES + 1), {})
    return (map_batches(rows, _score, "doc_id long, quality double, rules_quality double", model)
            .withColumn("kept", F.col("quality") > 1 - reject))


def _keep(batches: Iterator[pa.RecordBatch], model: QualityModel, reject: float,
          text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, text_col, 1 << 18):
        yield batch.filter(pa.array(model.bad(measure(batch.column(text_col))[1]) < reject))


def good_documents(docs: DataFrame, model: QualityModel | None = None, reject: float = REJECT,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text ``score_quality`` keeps."""
    model = model or train_quality_model(docs, id_col, text_col)
    return map_batches(docs, _keep, docs.schema, model, reject, text_col) if model else docs


def document_quality(spark: SparkSession, data: str) -> DataFrame:
    """Quality of every text of ``documents`` by a model trained on them without labels."""
    return score_quality(read_table(spark, data, "documents"))
