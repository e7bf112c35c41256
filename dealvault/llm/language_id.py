"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A trigram's vector binds those
of its letters, each permuted by its place; a text's vector is the sum over its
trigrams, and a language's prototype the sum over its documents. A text gets
the language whose prototype has the largest cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealvault.llm.arrow_text import add_columns, as_text

DIMENSIONS = 1024
#: Most documents that the prototype of a language is learned from.
FIT_ROWS = 3_000
UNKNOWN = "und"
_BLOCK, _COLUMNS = 256, 4096


class Profiles:
    """Vectors of texts, with the vectors of the trigrams met so far."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.letters: dict[int, np.ndarray] = {}
        self.is_letter: dict[int, bool] = {}

    def _letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            self.letters[code] = np.random.default_rng(code).choice(np.array([-1, 1], np.int8), self.dimensions)
        return self.letters[code]

    def _trigrams(self, keys: np.ndarray) -> np.ndarray:
        """Vectors of trigrams given as three code points of 21 bits."""
        parts = [(keys >> shift) & 0x1FFFFF for shift in (42, 21, 0)]
        bound = np.ones((len(keys), self.dimensions), np.float32)
        for place, part in enumerate(parts):
            known, at = np.unique(part, return_inverse=True)
            bound *= np.roll(np.array([self._letter(int(c)) for c in known]), 2 - place, axis=1)[at]
        return bound

    def of(self, texts: list[str]) -> np.ndarray:
        """One vector for each text; all zero where it has no letter. Letter case and runs of other characters do not count."""
        found = [self._block(texts[i : i + _BLOCK]) for i in range(0, len(texts), _BLOCK)]
        return np.concatenate(found) if found else np.empty((0, self.dimensions), np.float32)

    def _block(self, texts: list[str]) -> np.ndarray:
        codes = np.frombuffer("\n".join(["", *(t.lower().replace("\n", " ") + " " for t in texts), ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        distinct, at = np.unique(codes, return_inverse=True) if codes.max() > 0xFFFF else (np.flatnonzero(np.bincount(codes)), None)
        for code in distinct.tolist():
            if code not in self.is_letter:
                self.is_letter[code] = chr(code).isalpha()
        letter = np.array([self.is_letter[c] for c in distinct.tolist()])
        if at is None:
            table = np.zeros(int(distinct[-1]) + 1, bool)
            table[distinct] = letter
            letter = table[codes]
        else:
            letter = letter[at]
        text = np.cumsum(codes == 10) - 1
        codes = np.where(letter, codes, 32)
        used = letter | np.append(True, letter[:-1]) | (np.diff(text, prepend=-1) > 0)  # one space for each run
        codes, text, letter = codes[used], text[used], letter[used]
        whole = (text[2:] == text[:-2]) & (letter[1:-1] | letter[2:] & letter[:-2])
        keys = (codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])[whole]
        known, column = np.unique(keys, return_inverse=True)
        order = np.argsort(column, kind="stable")
        column, text = column[order], text[2:][whole][order]
        out = np.zeros((len(texts), self.dimensions), np.float32)
        # Texts in scripts of many letters have millions of trigrams: some at a time.
        for start in range(0, len(known), _COLUMNS):
            end = min(start + _COLUMNS, len(known))
            some = slice(*np.searchsorted(column, [start, end]))
            counts = np.bincount(text[some] * (end - start) + column[some] - start, minlength=len(texts) * (end - start))
            out += counts[: len(texts) * (end - start)].reshape(len(texts), -1).astype(np.float32) @ self._trigrams(known[start:end])
        return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def learn_prototypes(documents: DataFrame, text: str = "text", lang: str = "lang", max_rows: int = FIT_ROWS) -> dict[str, np.ndarray]:
    """A unit vector for each language, from about ``max_rows`` of its documents, chosen by the hash of their text.

    Rows without a language or text teach nothing. Each task adds up its own documents first.
    """
    known = documents.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    shares = known.groupBy("lang").agg((F.lit(max_rows) / F.greatest(F.count(F.lit(1)), F.lit(max_rows))).alias("share"))
    sample = known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.col("share") * 1_000_003).select("lang", "text")

    def run(batches):
        profiles, sums = Profiles(), {}
        for batch in batches:
            langs, vectors = np.array(batch.column(0).to_pylist()), _unit(profiles.of(batch.column(1).to_pylist()))
            for name in np.unique(langs):
                sums[str(name)] = sums.get(str(name), 0) + vectors[langs == name].sum(axis=0)
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(sums), pa.string()), "part": pa.array([v.astype(np.float64).tolist() for v in sums.values()], pa.list_(pa.float64()))})

    parts = sample.mapInArrow(run, "lang string, part array<double>")
    totals = parts.select("lang", F.posexplode("part").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value"))
    sums: dict[str, np.ndarray] = {}
    for row in totals.collect():
        sums.setdefault(row.lang, np.zeros(DIMENSIONS))[row.place] = row.value
    return {lang: _unit(total).astype(np.float32) for lang, total in sums.items()}


def identify(documents: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (the cosine, from 0 to 1).

    A text that is null or has no letter is ``und`` with score 0, as is every text if no language is known.
    """
    names = sorted(prototypes)

    def task():
        profiles, languages = Profiles(), np.array([prototypes[n] for n in names])

        def run(texts: pa.Array) -> list[pa.Array]:
            vectors = profiles.of(as_text(texts))
            if not names or not len(vectors):
                return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))]
            cosines = _unit(vectors) @ languages.T
            best = cosines.argmax(axis=1)
            some = vectors.any(axis=1)
            score = np.where(some, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0).astype(np.float64)
            return [pa.array([names[b] if s else UNKNOWN for b, s in zip(best.tolist(), some.tolist())]), pa.array(score)]

        return run

    return add_columns(documents, task, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())], text, keep)
