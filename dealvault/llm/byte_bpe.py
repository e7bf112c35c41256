"""Byte-level BPE: encoding by replaying the merges over many words at once, and decoding.

Texts are cut into words by a split pattern. The distinct words of a slice of
the corpus are encoded together: an inverted index leads from each mergeable
token pair to its positions in all words, merges run in rank order, and each
merge updates only the pairs next to it. Words met before are looked up.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dealvault.llm.arrow_text import Codes, add_columns, as_text

#: Split pattern of the GPT-2 family of byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> list[bytes]:
    """Tokens by id from a rank file (base64 token and rank on each line)."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return [ranks[i] for i in range(len(ranks))]


@dataclass
class Vocabulary:
    """Tokens by id, and the rank that each mergeable pair of ids becomes, in order of the pairs."""

    tokens: list[bytes]
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        ids = {token: i for i, token in enumerate(tokens)}
        pairs = {ids[t[:k]] << 32 | ids[t[k:]]: i for i, t in enumerate(tokens) for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids}
        order = sorted(pairs)
        return cls(tokens, np.array(order, np.int64), np.array([pairs[x] for x in order], np.int32))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1 where it does not merge or one side is no token."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.merged[at], -1)


class MergeReplay:
    """Encodes sets of words by one replay of the merges over all of them.

    Ranks are taken from the lowest, and a rank merges at all its positions at
    once. Only where a merge makes a pair of lower rank do the later positions
    of the word wait for their next turn.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        parts, merged = [vocabulary.pairs >> 32, vocabulary.pairs & 0xFFFFFFFF], vocabulary.merged
        self.unordered = set(np.concatenate([part[merged < part] for part in parts]).tolist())
        self.whole = {t: i for i, t in enumerate(vocabulary.tokens)}
        self.single = np.array([self.whole[bytes([b])] for b in range(256)], np.int32)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and how many belong to each word."""
        direct = np.array([self.whole.get(w, -1) for w in words], np.int32)
        sizes = np.array([len(w) for w in words], np.int64)
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes + 1)
        ends = np.cumsum(sizes + 1) - 1
        ids = np.append(self.single[np.frombuffer(b"\0".join(words), np.uint8)], np.int32(-1))
        ids[ends] = -1  # no pair reaches over the end of a word
        known = np.flatnonzero(direct >= 0)
        ids[direct[word] >= 0] = -1
        ids[ends[known] - sizes[known]] = direct[known]
        after, before = np.arange(1, len(ids) + 1, dtype=np.int32), np.arange(-1, len(ids) - 1, dtype=np.int32)
        rank_at = np.append(self.vocabulary.rank(ids[:-1], ids[1:]), np.int32(-1))
        places: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        ranks: list[int] = []

        def found(at: np.ndarray) -> None:
            """Enter pairs into the index, by the rank they merge into."""
            new = rank_at[at]
            order = np.argsort(new, kind="stable")
            new, at = new[order], at[order]
            cuts = np.flatnonzero(new[1:] != new[:-1]) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(new)]):
                if end > start and (rank := int(new[start])) >= 0:
                    if rank not in places:
                        heappush(ranks, rank)
                    places[rank].append(at[start:end])

        found(np.flatnonzero(rank_at >= 0).astype(np.int32))
        while ranks:
            rank = heappop(ranks)
            at = places.pop(rank)
            at = np.sort(np.concatenate(at)) if len(at) > 1 else at[0]
            entered = at = at[rank_at[at] == rank]  # an earlier merge may have taken one of the two
            if not len(at):
                continue
            owner = word[at]
            if several := bool((owner[1:] == owner[:-1]).any()):
                at = at[_alternate(after[at[:-1]] == at[1:])]
                if rank in self.unordered:
                    at = at[~self._wait(rank, at, ids, before, after, word)]
            gone = after[at]
            right = after[gone]
            ids[at], ids[gone], rank_at[gone] = rank, -1, -1
            after[at], before[right] = right, at
            left = before[at]
            other = left >= 0
            if several:
                other[1:] &= left[1:] != at[:-1]  # those have just merged themselves
            left, above = left[other], at[other]
            rank_at[at] = self.vocabulary.rank(ids[at], ids[right])
            rank_at[left] = self.vocabulary.rank(ids[left], ids[above])
            found(np.concatenate([at, left]))
            if several and rank in self.unordered:
                found(entered[rank_at[entered] == rank])
        alive = np.concatenate([[0], np.cumsum(ids >= 0)])
        return ids[ids >= 0], np.diff(alive[ends], prepend=0)

    def _wait(self, rank: int, at: np.ndarray, ids: np.ndarray, before: np.ndarray, after: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Whether an earlier merge in the same word makes a pair of lower rank, which comes first."""
        right = after[after[at]]
        left = np.where(np.append(False, right[:-1] == at[1:]), rank, ids[before[at]])
        token = np.full(len(at), rank, np.int32)
        made = np.stack([self.vocabulary.rank(left, token), self.vocabulary.rank(token, ids[right])])
        lower = ((made >= 0) & (made < rank)).any(axis=0)
        earlier = np.cumsum(lower) - lower
        return earlier > earlier[np.searchsorted(word[at], word[at])]


def _alternate(overlaps: np.ndarray) -> np.ndarray:
    """Every other one of positions that each overlap the next, from the first; all others."""
    at = np.arange(len(overlaps) + 1)
    start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, at))
    return (at - start) % 2 == 0


class Encoder:
    """Encodes texts, with a table of the words met so far."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN):
        import regex

        self.split, self.replay = regex.compile(pattern).findall, MergeReplay(vocabulary)
        self._empty()

    def _empty(self) -> None:
        self.words, self.ids, self.starts = Codes(), np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the offsets of the texts in them."""
        if self.words.full():
            self._empty()
        coded = [self.words.of(self.split(text)) for text in texts]
        if new := self.words.since(len(self.starts) - 1):
            ids, sizes = self.replay.encode([w.encode() for w in new])
            self.ids = np.concatenate([self.ids, ids])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        flat, ends = _gather(self.ids, self.starts, np.concatenate([np.empty(0, np.int32), *coded]))
        return flat, ends[np.concatenate([[0], np.cumsum([len(c) for c in coded], dtype=np.int64)])]


def _gather(values: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of values that codes stand for, joined, and the offsets of the runs."""
    sizes = np.diff(starts)[codes]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], sizes)], ends


def encode(df: DataFrame, tokens: list[bytes], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``token_ids``, an integer array. An empty or null text has none; special tokens are ordinary text."""
    shared = SparkContext.getOrCreate().broadcast(Vocabulary.of(tokens))

    def task():
        encoder = Encoder(shared.value)

        def run(texts: pa.Array) -> list[pa.Array]:
            ids, offsets = encoder.encode(as_text(texts))
            return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))]

        return run

    return add_columns(df, task, [T.StructField("token_ids", T.ArrayType(T.IntegerType()))], text, keep, slice_bytes=10 << 20)


def decode(df: DataFrame, tokens: list[bytes], ids: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """Adds ``decoded``, the bytes that an array of token ids stands for. A null array gives empty bytes."""
    shared = SparkContext.getOrCreate().broadcast(tokens)
    kept = df.columns if keep is None else keep

    def run(batches):
        table = pa.array(shared.value, pa.large_binary())
        size = np.array([len(t) for t in shared.value], np.int64)
        for batch in batches:
            arrays = batch.column(len(kept))
            flat = arrays.flatten()
            joined = table.take(flat).buffers()[2] if len(flat) else pa.py_buffer(b"")
            counts = pc.fill_null(pc.list_value_length(arrays), 0).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(size[flat.to_numpy()])])
            offsets = ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
            whole = pa.Array.from_buffers(pa.large_binary(), len(arrays), [None, pa.py_buffer(offsets.astype(np.int64)), joined])
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], whole.cast(pa.binary())], names=schema.names)

    inner = df.select(*kept, df[ids].alias("source ids")).toDF(*[f"c{i}" for i in range(len(kept))], "source")
    schema = T.StructType([*inner.schema.fields[:-1], T.StructField("decoded", T.BinaryType())])
    return inner.mapInArrow(run, schema).toDF(*kept, "decoded")
