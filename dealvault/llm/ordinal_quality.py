"""Ordinal quality classifier: one weight vector, ordered thresholds.

Ratings are grades 0 < 1 < ... < K. A document has one score, the sum of the
weights of its hashed text features, and ``P(grade <= k) = sigmoid(t_k - score)``
with thresholds ``t_0 < t_1 < ...`` (cumulative-link regression). The expected
grade and the probability of reaching a grade both follow from the score.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealvault.llm.arrow_text import Codes, add_columns, as_text

BITS = 18
#: Most rated documents that a fit reads; the rest of the ratings is left for evaluation.
FIT_ROWS = 12_000


def _word_features(word: str) -> tuple[int, int, int]:
    """Hashes of a word without outer punctuation, of its first four and of its last three characters."""
    bare = word.strip(".,;:!?\"'()[]") or word
    mask = (1 << BITS) - 1
    return tuple(zlib.crc32(x.encode("utf-8", "surrogatepass")) & mask for x in ("w" + bare, "p" + bare[:4], "s" + word[-3:]))


class Features:
    """Hashed features of texts: each distinct word, word start and word end once, and how repetitive the text is."""

    def __init__(self):
        self.codes = Codes()
        self.hashes = np.empty((0, 3), np.int32)

    def of(self, texts: list[str]) -> list[np.ndarray]:
        if self.codes.full():
            self.__init__()
        coded = [self.codes.of(text.lower().split()) for text in texts]
        if new := self.codes.since(len(self.hashes)):
            self.hashes = np.concatenate([self.hashes, np.array([_word_features(w) for w in new], np.int32)])
        return [self._row(words) for words in coded]

    def _row(self, words: np.ndarray) -> np.ndarray:
        found, times = np.unique(words, return_counts=True)
        n = len(words)
        shape = f"variety {8 * len(found) // n} of {min(n.bit_length(), 7)}, most {8 * int(times.max()) // n}" if n else "empty"
        return np.append(np.unique(self.hashes[found]), np.int32(zlib.crc32(shape.encode()) & ((1 << BITS) - 1)))


@dataclass
class OrdinalModel:
    """Weights of the hashed features and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Column k: probability of a grade over k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def telling(rows: list[np.ndarray], grades: np.ndarray, least: float = 9.0) -> np.ndarray:
    """Features whose presence goes with the grade by ``least`` standard errors or more.

    The other weights stay zero; else thousands of neutral words, each a little
    off, would drown the few that matter in a long text.
    """
    over = np.array([(grades > k) - np.mean(grades > k) for k in range(int(grades.max()))]).reshape(-1, len(rows))
    seen, sums = np.zeros(1 << BITS), np.zeros((len(over), 1 << BITS))
    for row, features in enumerate(rows):  # each has a feature once
        seen[features] += 1
        for total, grade in zip(sums, over):
            total[features] += grade[row]
    chosen = np.zeros(1 << BITS, bool)
    for total, grade in zip(sums, over):
        error = np.sqrt(seen * np.var(grade) * (1 - seen / (len(rows) + 1)) + 1e-9)
        chosen |= (np.abs(total) > least * error) & (seen >= 5)
    return chosen


def fit(rows: list[np.ndarray], grades: np.ndarray, steps: int = 120, penalty: float = 1e-4, rate: float = 0.1) -> OrdinalModel:
    """Fit by full-gradient steps with per-weight scaling (Adam) on the mean log-likelihood.

    The thresholds are kept apart as a first value and positive gaps, so they
    stay ordered. Grades that no document has leave a wide but finite gap.
    """
    top = max(int(grades.max()), 1)
    chosen = telling(rows, grades)
    rows = [np.append(r[chosen[r]], np.int32(1 << BITS)) for r in rows]  # the last stands for texts without any
    flat, lengths = np.concatenate(rows), np.array([len(r) for r in rows])
    owner, starts = np.repeat(np.arange(len(rows)), lengths), np.concatenate([[0], np.cumsum(lengths)[:-1]])
    weight = 1 / len(rows)
    w = np.zeros((1 << BITS) + 1)
    cut = np.concatenate([[-1.0], np.zeros(top - 1)])  # first threshold, then log gaps
    state = [np.zeros_like(w), np.zeros_like(w), np.zeros_like(cut), np.zeros_like(cut)]
    for step in range(1, steps + 1):
        t = cut[0] + np.concatenate([[0], np.cumsum(np.exp(cut[1:]))])
        score = np.add.reduceat(w[flat], starts)
        below = 1 / (1 + np.exp(np.clip(score[:, None] - t[None, :], -50, 50)))
        edges = np.hstack([np.zeros((len(rows), 1)), below, np.ones((len(rows), 1))])
        slope = edges * (1 - edges)
        at = np.arange(len(rows))
        p = np.maximum(edges[at, grades + 1] - edges[at, grades], 1e-9)
        up, low = weight * slope[at, grades + 1] / p, weight * slope[at, grades] / p
        by_score = up - low
        by_cut = np.bincount(grades + 1, -up, top + 2)[1:-1] + np.bincount(grades, low, top + 2)[1:-1]
        grad_w = np.bincount(flat, by_score[owner], len(w)) + penalty * w
        tail = np.cumsum(by_cut[::-1])[::-1]
        grad_cut = np.concatenate([[tail[0]], tail[1:] * np.exp(cut[1:])])
        for x, g, m, v in ((w, grad_w, state[0], state[1]), (cut, grad_cut, state[2], state[3])):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return OrdinalModel(w[:-1].astype(np.float32), cut[0] + np.concatenate([[0], np.cumsum(np.exp(cut[1:]))]) - w[-1])


def rating(quality: Column, toxic: Column) -> Column:
    """Grade 0 for toxic, 1 for poor and 2 for good text; null where either judgement is missing."""
    return F.when(quality.isNull() | toxic.isNull(), None).when(toxic == 1, 0).otherwise(1 + quality).cast("int")


def fit_ratings(documents: DataFrame, ratings: DataFrame, id_column: str = "doc_id", text: str = "text", max_rows: int = FIT_ROWS) -> OrdinalModel:
    """Fit on about ``max_rows`` rated documents, chosen by the hash of their ids.

    ``ratings`` has the id and an integer ``grade`` from 0; null grades and
    grades of unknown documents are ignored. Without a single rating the model
    expects the top grade of every document.
    """
    known = ratings.select(F.col(id_column).alias("rated"), F.col("grade").cast("int").alias("grade")).where("grade >= 0 and rated is not null")
    share = max_rows / max(known.count(), max_rows)
    # The sample's size has a bound, so it may be broadcast.
    sample = F.broadcast(known.where(F.pmod(F.xxhash64("rated"), F.lit(1_000_003)) < int(share * 1_000_003)))
    rated = documents.select(F.col(id_column).alias("rated"), F.col(text).alias("text")).join(sample, "rated").select("grade", "text")

    def task():
        features = Features()
        return lambda texts: [pa.array([r.tobytes() for r in features.of(as_text(texts))], pa.binary())]

    found = add_columns(rated, task, [T.StructField("features", T.BinaryType())], keep=["grade"]).toArrow()
    if not found.num_rows:
        return OrdinalModel(np.zeros(1 << BITS, np.float32), np.array([-50.0]))
    rows = [np.frombuffer(x, np.int32) for x in found["features"].to_pylist()]
    order = np.argsort([zlib.crc32(row) for row in rows], kind="stable")
    return fit([rows[i] for i in order], found["grade"].to_numpy()[order])


def grade_documents(documents: DataFrame, model: OrdinalModel, text: str = "text", least_tail: float = 0.4, keep: list[str] | None = None) -> DataFrame:
    """Adds ``expected_grade``, ``top_probability`` and ``kept`` to each document.

    ``top_probability`` is the chance of the highest grade; documents reach the
    selection (``kept``) from ``least_tail`` on. A null text is read as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def task():
        features, fitted = Features(), shared.value

        def grade(texts: pa.Array) -> list[pa.Array]:
            scores = np.array([fitted.weights[row].sum() for row in features.of(as_text(texts))], np.float64)
            above = fitted.above(scores)
            return [pa.array(above.sum(axis=1)), pa.array(above[:, -1])]

        return grade

    fields = [T.StructField("expected_grade", T.DoubleType()), T.StructField("top_probability", T.DoubleType())]
    kept = [c for c in (documents.columns if keep is None else keep) if c != "kept"]
    return add_columns(documents, task, fields, text, kept).withColumn("kept", F.col("top_probability") >= least_tail)
