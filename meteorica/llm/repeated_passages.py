"""Removal of passages that an earlier document already holds.

A window is a fixed number of consecutive words.  Every word goes that lies in a window whose
words also stand, in this order, in a document with a smaller id.  Windows are judged on the
input, not on what is left of it.

Three steps keep the work in proportion to the input:

1. Each window has an anchor, the least hash of the shorter word runs in it, so equal windows
   have equal anchors.  Anchors that two documents share are kept in a bitmap of fixed size.
2. Around the anchors that most documents share, the passages of their first documents form the
   reference.  A suffix automaton of it is sent to every task, documents stream through it, and
   its matching statistics show every stretch of at least a window that the reference holds.
   The number of these anchors and of the windows kept for each is fixed, and with it the
   automaton's size.
3. The first document of all other windows with a shared anchor is found by a distributed
   minimum over the windows' hashes.

Equal texts are compared once.  Null texts have no words; texts shorter than a window lose
nothing.  Rows that repeat an id don't remove each other's words.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteorica.llm.words import hash_words, split_words, window_hashes
from meteorica.operators.joins import join_small
from meteorica.session import materialise

WINDOW_WORDS = 50
# Log 2 of the bits in the bitmap of shared anchors: 16 MB.
BITMAP_BITS = 27
# Anchors whose passages go into the automaton, and the fewest texts that must share them.
REFERENCE_ANCHORS = 512
REFERENCE_TEXTS = 32


class SuffixAutomaton:
    """All runs of the reference's words; built in one pass and linear in its length."""

    def __init__(self, passages: list[list[int]]):
        self.steps: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        last = 0
        for k, passage in enumerate(passages):
            for word in [*passage, -k - 1]:  # no text holds the negative numbers between passages
                last = self._extend(last, word)

    def _extend(self, last: int, word: int) -> int:
        new = self._add({}, 0, self.lengths[last] + 1)
        at = last
        while at >= 0 and word not in self.steps[at]:
            self.steps[at][word] = new
            at = self.links[at]
        if at >= 0:
            target = self.steps[at][word]
            if self.lengths[target] > self.lengths[at] + 1:
                copy = self._add(dict(self.steps[target]), self.links[target], self.lengths[at] + 1)
                while at >= 0 and self.steps[at].get(word) == target:
                    self.steps[at][word] = copy
                    at = self.links[at]
                self.links[target] = target = copy
            self.links[new] = target
        return new

    def _add(self, steps: dict[int, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.steps) - 1

    def matches(self, words: list[int]) -> list[int]:
        """For each word the length of the longest run ending there that the reference holds."""
        steps, links, lengths = self.steps, self.links, self.lengths
        at = length = 0
        found = []
        for word in words:
            while at and word not in steps[at]:
                at = links[at]
                length = lengths[at]
            if word in steps[at]:
                at, length = steps[at][word], length + 1
            found.append(length)
        return found


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Each window's anchor: the least hash of its runs of half its words."""
    least = window_hashes(hashes, width // 2)
    span, done = width - width // 2 + 1, 1
    if len(least) < span:
        return least[:0]
    while done * 2 <= span:
        least, done = np.minimum(least[:-done], least[done:]), done * 2
    rest = span - done
    return np.minimum(least[: len(least) - rest], least[rest:])


def _bits(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _spans(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Stretches of words that windows at the sorted ``starts`` cover."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > width)
    return list(zip(starts[np.r_[0, cut + 1]].tolist(), (starts[np.r_[cut, len(starts) - 1]] + width).tolist(), strict=True))


def _shared_anchors(texts: DataFrame, width: int) -> DataFrame:
    """(anchor, first, n): anchors in texts of at least two ids."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(anchors(hash_words(w := split_words(t), len(w)), width)).view(np.int64) for t in batch["text"]]
            yield pd.DataFrame({"key": batch["key"].to_numpy(), "anchors": found})

    rows = texts.select("key", "text").mapInPandas(run, "key long, anchors array<long>").select("key", F.explode("anchors").alias("anchor"))
    counts = rows.groupBy("anchor").agg(F.min("key").alias("first"), F.max("key").alias("last"), F.count("*").alias("n"))
    return materialise(counts.where("first < last").select("anchor", "first", "n"))


def _bitmap(shared: DataFrame) -> np.ndarray:
    """Which anchors may be shared; 64-bit pieces are put together in Spark, at most 2 million."""
    bit = F.shiftrightunsigned("anchor", 64 - BITMAP_BITS)
    pieces = shared.select(F.shiftright(bit, 6).alias("at"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(anchor, {64 - BITMAP_BITS}) & 63 as int))").alias("bit"))
    pieces = pieces.groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()
    whole = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    whole[pieces["at"].to_numpy(np.int64)] = pieces["bits"].to_numpy(np.int64)
    return whole.view(np.uint64)


def _reference(texts: DataFrame, shared: DataFrame, width: int) -> tuple[dict[int, int], list[list[int]]]:
    """The first document of each of the most shared anchors, and the passages around these."""
    top = shared.where(F.col("n") >= REFERENCE_TEXTS).orderBy(F.desc("n"), "anchor").limit(REFERENCE_ANCHORS).collect()
    first = {r.anchor % 2**64: r.first for r in top}
    wanted: dict[int, list[int]] = {}
    for anchor, key in first.items():
        wanted.setdefault(key, []).append(anchor)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"], strict=True):
                hashes = hash_words(words := split_words(text), len(words))
                own = anchors(hashes, width)
                starts = np.flatnonzero(np.isin(own, np.array(wanted[key], np.uint64)))
                # Each different window once, and for each anchor as many as can lie around one place.
                starts = starts[np.sort(np.unique(window_hashes(hashes, width)[starts], return_index=True)[1])]
                starts = starts[pd.Series(starts).groupby(own[starts]).cumcount().to_numpy() <= width - width // 2]
                # Only windows that follow each other directly share a passage, so that it holds no window
                # of an anchor that an earlier document has.
                runs = np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else []
                yield pd.DataFrame({"words": [hashes[r[0] : r[-1] + width].view(np.int64) for r in runs]})

    if not first:
        return {}, []
    passages = texts.where(F.col("key").isin(list(wanted))).select("key", "text").mapInPandas(run, "words array<long>")
    return first, [[w % 2**64 for w in r.words] for r in passages.collect()]


def _judged(texts: DataFrame, bitmap: np.ndarray, first: dict[int, int], passages: list[list[int]], width: int) -> DataFrame:
    """For each text what the automaton shows to be repeated, and the windows left to look up."""
    context = texts.sparkSession.sparkContext
    shared_bits, reference = context.broadcast(bitmap), context.broadcast((first, passages))
    del bitmap, first, passages

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, (first, passages) = shared_bits.value, reference.value
        automaton = SuffixAutomaton(passages) if passages else None
        common = np.sort(np.fromiter(first, np.uint64, len(first)))
        firsts = np.array([first[int(a)] for a in common], np.int64)
        for batch in batches:
            rows = []
            for key, text in zip(batch["key"], batch["text"], strict=True):
                hashes = hash_words(words := split_words(text), len(words))
                own = anchors(hashes, width)
                at = _bits(own)
                open_ = (bits[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) > 0
                sure = np.zeros(0, np.int64)
                if automaton and open_.any():
                    place = np.minimum(np.searchsorted(common, own), len(common) - 1)
                    starts = np.flatnonzero(open_ & (common[place] == own))
                    held = np.zeros(len(own), bool)
                    for a, b in _spans(starts, width):
                        lengths = np.array(automaton.matches(hashes[a:b].tolist()))
                        held[a + np.flatnonzero(lengths[width - 1 :] >= width)] = True
                    # Every window of the reference stands in its anchor's first document, which is so its own first.
                    sure = np.flatnonzero(held & (firsts[place] < key))
                    open_ &= ~held
                left = np.flatnonzero(open_)
                if len(sure) or len(left):
                    rows.append((key, [{"a": a, "b": b} for a, b in _spans(sure, width)], left, window_hashes(hashes, width)[left].view(np.int64)))
            columns = ["key", "sure", "starts", "windows"]
            yield pd.DataFrame(rows, columns=columns).assign(copy=batch["copy"].set_axis(batch["key"])[[r[0] for r in rows]].to_numpy()) if rows else pd.DataFrame(columns=[*columns, "copy"])

    return materialise(texts.select("key", "copy", "text").mapInPandas(run, "key long, sure array<struct<a: int, b: int>>, starts array<int>, windows array<long>, copy long"))


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WINDOW_WORDS) -> DataFrame:
    """(key, text, n_words, n_removed): the words that stay, joined by one space."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).withColumn("copy", F.xxhash64("text", F.octet_length("text")))
    copies = rows.where("text is not null").groupBy("copy").agg(F.min("key").alias("original"), F.count("*").alias("n")).where("n > 1")
    rows = join_small(rows, copies.select("copy", "original"), "copy", "left")
    texts = rows.where("text is not null and (original is null or key = original)")

    shared = _shared_anchors(texts, width)
    judged = _judged(texts, _bitmap(shared), *_reference(texts, shared, width), width)
    windows = judged.select("key", "copy", F.arrays_zip("starts", "windows").alias("w")).select("key", "copy", F.explode("w").alias("w"))
    windows = windows.select("key", "copy", F.col("w.starts").alias("start"), F.col("w.windows").alias("window"))
    firsts = windows.groupBy("window").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last").select("window", "first")
    found = windows.join(firsts, "window").where("first < key").select("key", "copy", "start")
    # Stretches rather than windows: they are few in any document.
    found = found.groupBy("key", "copy").agg(F.sort_array(F.collect_list("start")).alias("starts")).select("key", "copy", _merged(width).alias("gone"))
    found = found.unionByName(judged.where(F.size("sure") > 0).select("key", "copy", F.col("sure").alias("gone")))
    spans = found.groupBy("key", "copy").agg(F.flatten(F.collect_list("gone")).alias("gone"))
    rows = join_small(rows, spans.withColumnRenamed("key", "of").withColumnRenamed("copy", "_copy"), (F.col("key") == F.col("of")) & (F.col("copy") == F.col("_copy")), "left")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for k, t, original, gone in zip(batch["key"], batch["text"], batch["original"], batch["gone"], strict=True):
                words = split_words(t)
                kept = [] if original < k and len(words) >= width else words
                if kept and gone is not None:
                    stays = np.ones(len(words), bool)
                    for s in gone:
                        stays[s["a"] : s["b"]] = False
                    kept = list(itertools.compress(words, stays))
                out.append((k, b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), len(words) - len(kept)))
            yield pd.DataFrame(out, columns=["key", "text", "n_words", "n_removed"])

    out = rows.select("key", "text", F.coalesce("original", "key").alias("original"), "gone").mapInPandas(cut, "key long, text string, n_words long, n_removed long")
    return out.withColumnRenamed("key", key)


def _merged(width: int):
    """Sorted window starts as disjoint stretches (a, b)."""
    empty = F.expr("cast(array() as array<struct<a: int, b: int>>)")

    def add(spans, start):
        last = F.element_at(spans, -1)
        joined = F.concat(F.slice(spans, F.lit(1), F.size(spans) - 1), F.array(F.struct(last["a"].alias("a"), (start + width).alias("b"))))
        return F.when((F.size(spans) > 0) & (F.get(spans, F.size(spans) - 1)["b"] >= start), joined).otherwise(F.concat(spans, F.array(F.struct(start.alias("a"), (start + width).alias("b")))))

    return F.aggregate("starts", empty, add)
