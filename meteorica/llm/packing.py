"""Packing of tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and a first piece with the rest.
How the pieces combine depends on their lengths alone, so the packing is worked out on the
histogram of lengths, which is never longer than a sequence, whatever the input size:

1. list the patterns of up to three lengths that fill a sequence exactly;
2. fit how often each is used to the histogram by non-negative least squares;
3. round these counts down, so that no length is used more often than it occurs;
4. pack what is left by best fit, longest first, equal sequences counted together.

Pieces of one length are then numbered and take the places the plan holds for that length.

Null texts are empty.  Every document ends with ``end_id``, so an empty one has one token.
Repeated rows are packed once each.
"""

from __future__ import annotations

import heapq
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteorica.session import materialise

SEQUENCE_TOKENS = 1024
END_ID = 2
FIT_STEPS = 300
# Pieces of one length are numbered in groups of about this size.
GROUP_PIECES = 500

# How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(definition: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of a byte-level BPE given as a ``tokenizers`` JSON text: those of its tokens and the special ones."""
    spec = json.loads(definition)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    to_byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return {bytes(map(to_byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}, special


def load_encoding(ranks: dict[bytes, int], special: dict[str, int]) -> tiktoken.Encoding:
    """An encoder with the ids of :func:`read_vocabulary`.

    They are in merge order, so they serve as merge ranks, which encode several times faster.
    """
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut(n_tokens: int, size: int = SEQUENCE_TOKENS) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter than ``size``."""
    first = n_tokens % size or size
    return [(0, first), *((start, size) for start in range(first, n_tokens, size))]


def patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """Rows of three lengths (0: none), longest first, that add up to ``size``."""
    present = np.zeros(size + 1, bool)
    present[lengths] = present[0] = True
    a, b = np.meshgrid(np.flatnonzero(present), np.flatnonzero(present), indexing="ij")
    c = size - a - b
    fits = (a >= b) & (b >= c) & (c >= 0)
    a, b, c = a[fits], b[fits], c[fits]
    return np.stack([a, b, c], axis=1)[present[c]]


def fit_counts(shapes: np.ndarray, histogram: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """How often to use each pattern: least squares against the histogram, kept non-negative.

    Multiplicative updates need no step size and never leave the feasible region.
    """
    used = lambda x: sum(np.bincount(shapes[:, k], x, len(histogram)) for k in range(3)) * (np.arange(len(histogram)) > 0)
    pull = lambda h: h[shapes].sum(axis=1)
    want = pull(histogram.astype(float))
    counts = np.full(len(shapes), histogram.sum() / max(1, 3 * len(shapes)))
    for _ in range(steps):
        counts *= want / np.maximum(pull(used(counts)), 1e-12)
    return counts


def plan_sequences(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, number of sequences made so) for all pieces of the histogram."""
    left = np.zeros(size + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    plan = [((size,), int(left[size]))] if left[size] else []
    left[size] = 0
    shapes = patterns(np.flatnonzero(left), size)
    counts = np.floor(fit_counts(shapes, left)).astype(np.int64) if len(shapes) else shapes
    for k in np.flatnonzero(counts):
        lengths = tuple(x for x in shapes[k].tolist() if x)
        n = min(int(counts[k]), *(int(left[x]) // lengths.count(x) for x in lengths))
        if n > 0:
            for x in lengths:
                left[x] -= n
            plan.append((lengths, n))
    return plan + best_fit(left, size)


def best_fit(left: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first; sequences with equal contents are one entry with a count."""
    groups: dict[int, list[tuple[tuple[int, ...], int]]] = {}  # by free room
    for length in range(size, 0, -1):
        todo = int(left[length])
        rooms = [r for r in groups if r >= length]
        heapq.heapify(rooms)
        while todo and rooms:
            room = heapq.heappop(rooms)
            entries, groups[room] = groups[room], []
            for contents, n in entries:
                # Each gets as many as fit; the last one may get fewer.
                fit = min(room // length, -(-todo // n)) if todo else 0
                full = min(n, todo // fit) if fit else 0
                rest = todo - full * fit if full < n and fit else 0
                for k, m in ((fit, full), (rest, 1 if 0 < rest < fit else 0), (0, n - full - (0 < rest < fit))):
                    if m:
                        groups.setdefault(room - k * length, []).append((contents + (length,) * k, m))
                        todo -= k * m
            if not groups[room]:
                del groups[room]
        each = size // length
        for k, m in ((each, todo // each), (todo % each, 1)):
            if k and m:
                groups.setdefault(size - k * length, []).append(((length,) * k, m))
    return [entry for entries in groups.values() for entry in entries]


def places(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the pieces of each length go, by their number within it.

    Three sorted arrays: the code (length and first number), the first sequence, the offset.
    """
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, n in plan:
        offset = 0
        for length in lengths:
            rows.append(((length << 44) + taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + n
            offset += length
        sequence += n
    table = np.array(sorted(rows) or [(0, 0, 0)], np.int64)
    return table[:, 0], table[:, 1], table[:, 2]


def tokenize(docs: DataFrame, tokenizer: str, size: int, end_id: int, key: str, text: str) -> DataFrame:
    """The pieces of each document: (key, piece, start, length, ids_crc32)."""
    with open(tokenizer, encoding="utf-8") as file:
        # The vocabulary alone, about 1 MB: parsing its file takes many times that in every worker.
        shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(file.read()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(*shared.value)
        for batch in batches:
            rows = []
            for k, t in zip(batch["key"], batch["text"], strict=True):
                ids = np.array([*encoding.encode(t or "", allowed_special="all"), end_id], "<u4")
                rows += [(k, i, s, n, zlib.crc32(ids[s : s + n].tobytes())) for i, (s, n) in enumerate(cut(len(ids), size))]
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(run, f"key {rows.schema['key'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and its ``offset`` there."""
    pieces = materialise(tokenize(docs, tokenizer or default_tokenizer(), size, end_id, key, text))
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    shared = docs.sparkSession.sparkContext.broadcast(places(plan_sequences(histogram, size)))

    # Numbers within a length, without bringing all pieces of a common length together.
    groups = max(1, max(histogram.values(), default=1) // GROUP_PIECES)
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("key", "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    counts = grouped.groupBy("length", "group").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    own = F.row_number().over(Window.partitionBy("length", "group").orderBy("key", "piece", "ids_crc32")) - 1
    numbered = grouped.withColumn("own", own).join(counts, ["length", "group"]).withColumn("number", F.col("own") + F.col("before"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        codes, sequences, offsets = shared.value
        code = (length.to_numpy(np.int64) << 44) + number.to_numpy(np.int64)
        at = np.searchsorted(codes, code, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + code - codes[at], "offset": offsets[at]})

    out = numbered.withColumn("place", place("length", "number"))
    return out.select(F.col("key").alias(key), "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
