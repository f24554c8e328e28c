"""Language identification by character n-grams.

Texts become hashed counts of their letters' 1- to 3-grams, weighted by how
rare each is among documents. A multinomial logistic regression over them is
trained with follow-the-regularised-leader steps, whose elastic-net penalty
leaves most weights at zero, and a temperature fitted on documents it has not
seen makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.shingles import BASE, powers
from larkspur.llm.workers import map_batches, slices
from larkspur.tables import read_table

# Buckets that n-grams are hashed into.
BUCKETS = 1 << 14
# Labelled documents that the weights are fitted on, in equal parts of each language, but at least
# so many of each (or all it has); all other figures cover all documents.
SAMPLE, LEAST_EACH = 8000, 100
# Rows that Spark picks of a group without bringing the whole group together.
PICKED = 1000
UNKNOWN = "und"

PREDICTED_TYPE = "doc_id long, lang_pred string, score double"


@dataclass
class LanguageModel:
    """Weights (buckets by languages), the n-grams' rarity and the temperature."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, counts: np.ndarray) -> np.ndarray:
        return weigh(counts, self.rarity) @ self.weights + self.bias

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return softmax(self.logits(counts) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Damped counts times rarity, scaled to length 1."""
    x = np.log1p(counts) * rarity
    return x / max(float(np.sqrt(x @ x)), 1e-12)


# By code point up to U+FFFF: the small letter, or 0 for what is not a letter.
_LETTERS: list[np.ndarray] = []


def letters(text: str) -> np.ndarray:
    """Code points of small letters; each run of anything else becomes one 0."""
    if not _LETTERS:
        table = np.zeros(0x10000, np.uint32)
        for i in range(0x10000):
            if chr(i).isalpha():
                table[i] = ord(chr(i).lower()[0])
        _LETTERS.append(table)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    high = codes > 0xFFFF
    out = _LETTERS[0][np.where(high, 0, codes)]
    if high.any():
        found, at = np.unique(codes[high], return_inverse=True)
        small = [ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in found.tolist()]
        out[high] = np.array(small, np.uint32)[at]
    keep = np.ones(len(out) + 1, bool)
    keep[1:-1] = (out[1:] != 0) | (out[:-1] != 0)
    return out[keep[:-1]]


def gram_counts(text: str) -> np.ndarray | None:
    """Counts of the n-grams of a whole text by bucket; none for a text without letters."""
    codes = letters(text)
    if not codes.any():
        return None
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint64)
    weights = powers(BASE, 4)
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    two = codes[:-1] * weights[1] + codes[1:] * weights[2]
    three = two[:-1] + codes[2:] * weights[3]
    grams = np.concatenate([codes * weights[1], two, three])
    return np.bincount(((grams * np.uint64(0x94D049BB133111EB)) >> shift).astype(np.int64), minlength=BUCKETS)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task and bucket: in how many texts the bucket occurs; bucket -1 counts the texts."""
    found, n = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            counts = gram_counts(text.as_py() or "")
            if counts is not None:
                found += counts > 0
                n += 1
    used = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(found[used], n))],
                                     ["bucket", "n"])


def _sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for mark, text, lang in zip(*batch.columns):
            counts = gram_counts(text.as_py() or "")
            if counts is not None:
                used = np.flatnonzero(counts)
                rows.append((lang.as_py(), mark.as_py(), used.astype("<u2").tobytes(),
                             counts[used].astype("<u4").tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "mark", "at", "n"])


def fit_leader(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 2,
               step: float = 0.5, smooth: float = 1.0, lasso: float = 1e-3,
               ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Follow-the-regularised-leader over sparse ``examples`` (buckets, values).

    Per weight it keeps the summed gradients ``z`` and squared gradients ``n``;
    the weight follows from them and is exactly 0 while |z| is within ``lasso``.
    """
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))
    order = np.random.default_rng(7)

    def weights(at) -> np.ndarray:
        rate = (smooth + np.sqrt(n[at])) / step + ridge
        return np.where(np.abs(z[at]) <= lasso, 0.0, (np.sign(z[at]) * lasso - z[at]) / rate)

    for _ in range(epochs):
        for i in order.permutation(len(examples)).tolist():
            at, x = examples[i]
            w = weights(at)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            slope = x[:, None] * error
            squares = slope * slope
            z[at] += slope - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / step * w
            n[at] += squares
    fitted = weights(slice(None))
    return fitted[:-1], fitted[-1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray, shares: np.ndarray) -> float:
    """The divisor of the logits under which unseen labels, each counted by its share, are most likely."""
    def loss(t: float) -> float:
        return -float((shares * np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-300)).sum())

    return min(np.geomspace(0.2, 5, 60).tolist(), key=loss)


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         sample: int = SAMPLE) -> LanguageModel | None:
    """Fit a model to the labelled rows of ``docs``; none if no text with letters has a label.

    Rarity is counted over all of them, and every language that has a text with
    letters is known. Weights are fitted on an equal number of rows of each
    language, about ``sample`` together and the same ones on every run, so that
    rare languages are learned too. A fifth of them set the temperature, where
    each language counts by its true share.
    """
    rows = docs.filter(F.col(lang_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
        F.col(lang_col).cast("string").alias("lang"))
    per_bucket = (map_batches(rows.select("text"), _document_counts, "bucket long, n long")
                  .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    found = {r.bucket: r.n for r in per_bucket}
    n = found.pop(-1, 0)
    if not n:
        return None
    rarity = np.full(BUCKETS, np.log(1 + n))
    rarity[list(found)] = np.log((1 + n) / (1 + np.array(list(found.values())))) + 0.1
    marked = rows.filter(F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("doc_id", "text").alias("mark"))
    totals = {r.lang: r.n for r in marked.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    each = max(sample // max(len(totals), 1), LEAST_EACH)
    shares = -(-each // PICKED)
    # Each task drops what is beyond the limit before languages are brought together.
    place = F.dense_rank().over(Window.partitionBy("lang", F.pmod("mark", F.lit(shares))).orderBy("mark"))
    chosen = (marked.select("lang", "mark").withColumn("place", place).filter(F.col("place") <= each // shares)
              .select("lang", "mark").distinct())
    picked = marked.join(F.broadcast(chosen), ["lang", "mark"], "left_semi")  # about ``each`` rows per language
    got = sorted(map_batches(picked.select("mark", "text", "lang"), _sample_counts,
                             "lang string, mark long, at binary, n binary").dropDuplicates(["lang", "mark"]).collect())
    languages = sorted({r.lang for r in got})
    examples = []
    for r in got:
        at = np.frombuffer(r.at, "<u2").astype(np.int64)
        x = np.log1p(np.frombuffer(r.n, "<u4")) * rarity[at]
        examples.append((np.append(at, BUCKETS), np.append(x / max(np.sqrt(x @ x), 1e-12), 1.0)))
    labels = np.array([languages.index(r.lang) for r in got])
    sizes = np.bincount(labels)
    # Every fifth of a language, so that one with few texts is learned from all of them.
    unseen = (np.arange(len(got)) - (np.cumsum(sizes) - sizes)[labels]) % 5 == 4
    weights, bias = fit_leader([e for e, u in zip(examples, unseen) if not u], labels[~unseen], len(languages))
    model = LanguageModel(languages, rarity, weights, bias)
    if unseen.any():
        logits = np.array([x[:-1] @ weights[at[:-1]] + bias for (at, x), u in zip(examples, unseen) if u])
        judged = np.maximum(np.bincount(labels[unseen], minlength=len(languages)), 1)
        weight = np.array([totals[lang] for lang in languages]) / judged
        model.temperature = fit_temperature(logits, labels[unseen], weight[labels[unseen]])
    return model


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel | None) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        names, scores = [], []
        for text in batch.column("text"):
            counts = gram_counts(text.as_py() or "") if model else None
            if counts is None:
                names.append(UNKNOWN)
                scores.append(0.0)
            else:
                p = model.probabilities(counts)
                names.append(model.languages[int(np.argmax(p))])
                scores.append(float(p.max()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()),
                                          pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])


def predict_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, the most likely language and its probability.

    A null text or one without letters is ``und`` with score 0, and so is
    every text when there is no model. Null and repeated ids are kept.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(rows, _predict, PREDICTED_TYPE, model)


def document_languages(spark: SparkSession, data: str) -> DataFrame:
    """The language of every text of ``documents``, learned from three quarters of
    them; ``held_out`` marks the quarter that the model has not seen."""
    docs = read_table(spark, data, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs.filter(~held_out))
    return (predict_languages(docs, model).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
            .select("doc_id", "held_out", "lang_pred", "score"))
