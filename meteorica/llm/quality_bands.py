"""Quality rules on how well a text compresses.

Repetitive text compresses far better than prose and random text hardly at all.  The
zstandard ratio (bytes before over bytes after) of the whole document and of fixed chunks of
it must lie within limits that depend on the length compressed, since short inputs compress
worse.  Simple counts of words, symbols, repeated lines and repeated word windows go with it.

Null texts count as empty; they have no word and fail.  Repeated rows are judged alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteorica.llm.words import split_words, window_hashes

CHUNK_BYTES = 8192
# The part of a text's chunks that may lie outside their limits.
MAX_BAD_CHUNKS = 0.3
# Inputs of at least so many bytes: the lowest and highest ratio of acceptable text.
BANDS = ((0, 0.0, 12.0), (256, 1.05, 8.0), (1024, 1.2, 7.0), (8192, 1.35, 7.0), (65536, 1.4, 8.0))
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\v\f\r"
SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, bad_chunks double, base_failed boolean, kept boolean"
)


def within_band(ratio: float, n_bytes: int) -> bool:
    _, low, high = [b for b in BANDS if b[0] <= n_bytes][-1]
    return low <= ratio <= high


def repeated_words(words: list[bytes], width: int = REPEAT_WINDOW) -> int:
    """Words covered by a window of ``width`` words that the text holds twice or more."""
    if len(words) <= width:
        return 0
    hashes = window_hashes(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), width)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(len(hashes) + 1, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[: len(hashes)] += twice[:-1]
    edges[width : width + len(hashes)] -= twice[:-1]
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """All values of SCHEMA for one text."""
    text = text or ""
    words, data = split_words(text), text.encode("utf-8", "surrogatepass")
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
    ratio = len(data) / len(compressor.compress(data))
    chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
    good = [within_band(len(c) / len(compressor.compress(c)), len(c)) for c in chunks] if len(chunks) > 1 else [True]
    if len(chunks) > 1 and good[-1] and len(chunks[-1]) <= CHUNK_BYTES // 2:
        good.pop()  # a short good end doesn't make up for a bad chunk
    bad = good.count(False) / len(good)
    kept = not failed and within_band(ratio, len(data)) and bad <= MAX_BAD_CHUNKS
    word_chars = len(text) - sum(map(text.count, _SPACE))
    return len(words), word_chars, sum(map(text.count, _SYMBOLS)), len(lines) - len(set(lines)), repeats, ratio, bad, failed, kept


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's key with the values of SCHEMA, ``kept`` being the verdict."""
    names = re.findall(r"(\w+) \w+(?:,|$)", SCHEMA)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            found = pd.DataFrame([measure(t, compressor) for t in batch["text"]], columns=names)
            found.insert(0, "key", batch["key"].to_numpy())
            yield found

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(run, f"key {rows.schema['key'].dataType.simpleString()}, {SCHEMA}").withColumnRenamed("key", key)
