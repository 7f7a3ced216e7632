"""Toxic passages by maximum-scoring segments.

A word's score is the log-odds of its rate in toxic over its rate in clean documents, smoothed by a
Dirichlet prior in proportion to its rate in both. A word that is too rare for that is scored by its
beginning: languages that build words from parts seldom repeat a whole one. Words without significant
log-odds in either way share one score. A linear scan finds all runs of words whose sum no longer run
around them and no part of them exceeds. Under extreme-value statistics, the highest
sum found by chance in a clean text grows with the logarithm of its length; the excess over that
is calibrated to a probability on the training documents.

Words are runs of letters and digits, with A-Z in lower case. Texts without words, and null ones,
have no passage and the lowest score. Labels that are null are not learned from; without both
toxic and clean examples every score is 0. Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from vellum.llm.tables import stored
from vellum.llm.words import _LOWER_CODE, Words, hash_spans, hash_words, mix, slices

#: Most labelled documents that a model is fitted on; that also bounds the words that it keeps.
FIT_DOCUMENTS = 200_000
#: Lengths of the beginnings that stand in for longer words, in bytes of UTF-8.
BEGINNINGS = (4, 6)
#: Weight of the prior in words, and the least z-score of a word that is kept.
PRIOR_WORDS, LEAST_Z = 10_000.0, 4.0
#: How many clean documents flagged are as bad as one toxic document missed.
MISS_COST = 3.0


def word_keys(texts: pa.Array) -> tuple[Words, list[np.ndarray]]:
    """The words of all texts, and their keys: of each beginning, 0 for words that are no longer than it, then of the whole."""
    words = hash_words(texts, lower=True, bare=True)
    length = words.end - words.start
    keys = [np.where(length > n, mix(hash_spans(words.data, words.start, np.minimum(words.start + n, words.end), _LOWER_CODE) + np.uint64(n)), np.uint64(0))
            for n in BEGINNINGS]
    return words, [*keys, words.hashes]


@dataclass
class SegmentModel:
    """Scores of keys (``keys`` ascending), of all other words, and the calibration."""

    keys: np.ndarray
    scores: np.ndarray
    other: float = -1.0
    scale: float = 1.0
    slope: float = 0.0
    intercept: float = -800.0

    def find(self, keys: list[np.ndarray]) -> np.ndarray:
        """The place of each word's longest known key, or -1."""
        found = np.full(len(keys[-1]), -1)
        if len(self.keys):
            for key in keys:
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                found = np.where(self.keys[at] == key, at, found)
        return found

    def score_words(self, keys: list[np.ndarray]) -> np.ndarray:
        return np.append(self.scores, self.other)[self.find(keys)]

    def excess(self, best: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Scaled best sum of each text beyond what chance gives a text of its length."""
        return self.scale * best - np.log(np.maximum(n_words, 1))

    def probability(self, best: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.excess(best, n_words) + self.intercept, -700, 700)))


def best_segment(sums: np.ndarray) -> tuple[float, int, int]:
    """The highest rise ``sums[j] - sums[i]`` with i < j over prefix sums, and its i and j."""
    rise = sums[1:] - np.minimum.accumulate(sums[:-1])
    j = int(np.argmax(rise)) + 1
    i = int(np.argmin(sums[:j]))
    return float(rise[j - 1]), i, j


def significant_segments(scores: np.ndarray, least: float) -> list[tuple[int, int, float]]:
    """Disjoint maximal runs of words with a sum of at least ``least``, in text order: first word, end, sum.

    Every stretch of positive scores is a candidate with the sums of all scores before and up to it.
    It joins the nearest earlier candidate that began lower, if that one ended lower too; links to those
    candidates keep the scan linear.
    """
    up = np.concatenate([[False], scores > 0, [False]])
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, int]] = []
    for first, end in zip(np.flatnonzero(~up[:-1] & up[1:]).tolist(), np.flatnonzero(up[:-1] & ~up[1:]).tolist()):
        link = len(found) - 1
        while True:
            while link >= 0 and sums[found[link][0]] >= sums[first]:
                link = found[link][2]
            if link < 0 or sums[found[link][1]] >= sums[end]:
                break
            first, _, before = found[link]
            del found[link:]
            link = before
        found.append((first, end, link))
    return [(first, end, float(sums[end] - sums[first])) for first, end, _ in found if sums[end] - sums[first] >= least]


_COUNTS = ["key", "clean", "toxic"]


def _counts(rows: DataFrame, keys_of: Callable[[pa.Array], tuple[Words, list[np.ndarray]]]) -> DataFrame:
    """How many words of clean and of toxic texts have each key."""
    def run(batches):
        for batch in slices(batches, size=4 << 20):
            words, keys = keys_of(batch.column("text"))
            toxic = np.repeat(batch.column("toxic").to_numpy(zero_copy_only=False) == 1, np.diff(words.first))
            for key in keys:
                found, index = np.unique(key, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), *(pa.array(np.bincount(index[mask], minlength=len(found))) for mask in (~toxic, toxic))], names=_COUNTS)

    return rows.mapInArrow(run, "key long, clean long, toxic long").groupBy("key").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def fit_segments(labelled: DataFrame) -> SegmentModel:
    """Fit a model on ``labelled(text, toxic)``, of which at most about :data:`FIT_DOCUMENTS` rows are used."""
    rows = labelled.where("toxic in (0, 1)").select("text", "toxic")
    total = rows.count()
    if total > FIT_DOCUMENTS:
        share = int(FIT_DOCUMENTS / total * 1_000_000)
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)
    counts = stored(_counts(rows, word_keys), "word-counts")
    sums = counts.agg(*((F.sum(c) / (1 + len(BEGINNINGS))).alias(c) for c in _COUNTS[1:])).first()
    n0, n1 = float(sums["clean"] or 0), float(sums["toxic"] or 0)
    if not n0 or not n1:
        return SegmentModel(np.empty(0, np.uint64), np.empty(0))
    prior = (F.col("clean") + F.col("toxic")) * F.lit(PRIOR_WORDS / (n0 + n1))
    odds = lambda n, size: F.log((F.col(n) + prior) / F.greatest(F.lit(size + PRIOR_WORDS) - F.col(n) - prior, F.lit(1.0)))
    z = F.abs(odds("toxic", n1) - odds("clean", n0)) / F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    keys = np.sort(counts.where("key <> 0").where(z >= LEAST_Z).select("key").toPandas()["key"].to_numpy(np.int64).view(np.uint64))
    model = SegmentModel(keys, np.zeros(len(keys)))

    # Each word counts for its longest known key only.
    def assigned(texts: pa.Array) -> tuple[Words, list[np.ndarray]]:
        words, own = word_keys(texts)
        return words, [model.find(own).astype(np.int64).view(np.uint64)]

    table = _counts(rows, assigned).toPandas()
    clean, toxic = np.zeros(len(keys) + 1), np.zeros(len(keys) + 1)
    clean[table["key"]], toxic[table["key"]] = table["clean"], table["toxic"]
    prior = (clean + toxic) * PRIOR_WORDS / (n0 + n1) + 1e-9
    scores = np.log((toxic + prior) / (n1 + PRIOR_WORDS)) - np.log((clean + prior) / (n0 + PRIOR_WORDS))
    other = min(float(scores[-1]), -1e-3)
    # The scale at which a clean text's words multiply to 1 on average.
    low, high = 0.0, 64.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (clean / n0 * np.exp(np.minimum(middle * np.append(scores[:-1], other), 600))).sum()
        low, high = (low, middle) if mean > 1 else (middle, high)
    return _calibrated(SegmentModel(keys, scores[:-1], other, min(max(high, 0.05), 4.0)), rows)


def _calibrated(model: SegmentModel, rows: DataFrame) -> SegmentModel:
    """Set slope and intercept by logistic regression of the labels on the excess, rounded to tenths."""
    def run(batches):
        for batch in slices(batches, size=4 << 20):
            best, n_words, _ = _scan(model, batch.column("text"), None)
            yield pa.RecordBatch.from_arrays([pa.array(np.clip(np.round(model.excess(best, n_words), 1), -50, 200)), batch.column("toxic").cast(pa.int64())],
                                             names=["excess", "toxic"])

    bins = rows.mapInArrow(run, "excess double, toxic long").groupBy("excess", "toxic").count().toPandas()
    x, y, n = bins["excess"].to_numpy(float), bins["toxic"].to_numpy(float), bins["count"].to_numpy(float)
    n = np.where(y == 1, MISS_COST, 1.0) * n
    middle, spread = (n * x).sum() / n.sum(), 10.0
    a = np.stack([(x - middle) / spread, np.ones(len(x))], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ beta, -50, 50)))
        gradient = a.T @ (n * (y - p)) - 1e-2 * beta
        beta += np.linalg.solve((a * (n * p * (1 - p))[:, None]).T @ a + 1e-2 * np.eye(2), gradient)
    model.slope, model.intercept = beta[0] / spread, beta[1] - beta[0] * middle / spread
    return model


def _scan(model: SegmentModel, texts: pa.Array, least: float | None):
    """Best sum and number of words of each text, and its significant segments unless ``least`` is None."""
    words, keys = word_keys(texts)
    scores = model.score_words(keys)
    n = np.diff(words.first)
    best, found = np.zeros(len(n)), [[] for _ in n]
    # Texts without any positive word have no segment.
    for i in np.unique(np.searchsorted(words.first, np.flatnonzero(scores > 0), side="right") - 1):
        own = scores[words.first[i]: words.first[i + 1]]
        if least is None:
            best[i] = best_segment(np.concatenate([[0.0], np.cumsum(own)]))[0]
        else:
            found[i] = significant_segments(own, least)
            best[i] = max((s for _, _, s in found[i]), default=0.0) or best_segment(np.concatenate([[0.0], np.cumsum(own)]))[0]
    return best, n, found


def score_toxicity(docs: DataFrame, model: SegmentModel, chance: float = 0.01) -> DataFrame:
    """``doc_id, score, passages`` of each document.

    ``passages`` are the runs of words whose sum a clean text of a thousand words reaches with at
    most the given ``chance``: ``first_word, end_word, score``.
    """
    least = (np.log(1000) - np.log(chance)) / model.scale
    passage = StructType([StructField("first_word", LongType()), StructField("end_word", LongType()), StructField("score", DoubleType())])
    schema = StructType([docs.schema["doc_id"], StructField("score", DoubleType()), StructField("passages", ArrayType(passage))])
    kind = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("score", pa.float64())]))

    def run(batches):
        for batch in slices(batches):
            best, n_words, found = _scan(model, batch.column("text"), least)
            rows = [[{"first_word": a, "end_word": b, "score": s} for a, b, s in one] for one in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.probability(best, n_words)), pa.array(rows, kind)],
                                             names=["doc_id", "score", "passages"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)
