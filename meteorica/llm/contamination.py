"""Passages of benchmark items in documents, with Spark's own functions only.

A word is a run of letters and digits, A-Z lower-cased; all characters beyond ASCII count as
letters.  An item is cut into windows of consecutive words, a shorter one is a single window, and
every word of a document that lies inside an occurrence of a window is hit.  The search is a set
join with containment one, which is exact:

* a window is the set of its shingles (runs of a few words), ordered from rare to frequent by
  counts over all documents.  A document that contains the window holds all of them, so the prefix
  that must be shared is the rarest one alone; a window with a shingle that occurs nowhere is out;
* documents meet the windows on that shingle only.  Its place in both gives the place where the
  window must begin, and the window must fit into the document from there;
* the words at that place are compared with the window's.

The windows are sent to all tasks in blocks of bounded size, and the documents stream past them.

Null texts and texts without a word have no words and no hits, however long the others are; items
without a word match nothing.  Rows that repeat an id are told apart by their text, equal rows get
equal results, and empty tables give none.  Only the named columns are read, so others may have any name.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteorica.operators.joins import join_small
from meteorica.session import materialise

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Whatever isn't part of a lower-cased word.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Most rows of the windows' table that are sent to all tasks at once; a row is a few hundred bytes.
BLOCK_ROWS = 200_000


def words_of(text: Column) -> Column:
    """The lower-cased words of a text; none for null."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lowered, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _shingle(width: int | Column, at: Column) -> Column:
    """A hash of ``width`` of the words from place ``at`` on."""
    if isinstance(width, Column):
        return F.coalesce(*(F.when(width == w, _shingle(w, at)) for w in range(1, SHINGLE_WORDS + 1)))
    return F.xxhash64(F.lit(width), *(F.get("words", at + i) for i in range(width)))


def _windows(items: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """(item, passage, words) of all windows; ``passage`` is the words joined by spaces."""
    worded = items.select(F.col(key).cast("string").alias("item"), words_of(F.col(text)).alias("all_words")).where(F.size("all_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all_words") - size + 1, F.lit(1)))
    cut = worded.select("item", "all_words", F.explode(starts).alias("start")).select("item", F.slice("all_words", F.col("start"), size).alias("words"))
    return cut.select("item", F.array_join("words", " ").alias("passage"), "words").distinct()


def _occurrences(docs: DataFrame, widths: Sequence[int], *kept: str) -> DataFrame:
    """(kept, at, shingle) of every shingle of every document."""
    placed = docs.select(*kept, "words", F.posexplode("words").alias("at", "_word"))
    hashes = [_shingle(w, F.col("at")) for w in widths]
    return placed.select(*kept, "words", "at", hashes[0].alias("shingle") if len(hashes) == 1 else F.explode(F.array(*hashes)).alias("shingle"))


def _blocks(table: DataFrame) -> list[DataFrame]:
    """A stored table in blocks small enough to be sent to all tasks, split by shingle."""
    blocks = table.count() // BLOCK_ROWS + 1
    return [F.broadcast(table.where(F.pmod("shingle", F.lit(blocks)) == i)) for i in range(blocks)]


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _anchored(windows: DataFrame, docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """(passage, length, shingle, offset) of the windows whose shingles all occur, by their rarest one."""
    length = F.size("words")
    width = F.least(length, F.lit(SHINGLE_WORDS))
    passages = windows.dropDuplicates(["passage"]).select("passage", "words", length.alias("length"), width.alias("width"))
    offsets = passages.select("*", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("width"))).alias("offset"))
    shingles = materialise(offsets.select("passage", "length", "offset", _shingle(F.col("width"), F.col("offset")).alias("shingle")))
    wanted = materialise(shingles.select("shingle").distinct())
    found = _union([_occurrences(docs, widths).join(block, "shingle").groupBy("shingle").count() for block in _blocks(wanted)])
    ranked = shingles.join(materialise(found), "shingle", "left")
    rarest = F.min(F.struct("count", "shingle", "offset"))
    return ranked.groupBy("passage", "length").agg(rarest.alias("r"), F.count_if(F.col("count").isNull()).alias("absent")).where("absent = 0").select("passage", "length", "r.shingle", "r.offset")


def _found(docs: DataFrame, anchors: DataFrame, widths: Sequence[int]) -> DataFrame:
    """(doc, copy, start, length, passage) of every occurrence of a window."""
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.col("length") <= F.size("words"))
    here = F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")), " ")
    matches = [_occurrences(docs, widths, "doc", "copy").join(block, "shingle").where(fits & (here == F.col("passage"))) for block in _blocks(anchors)]
    return _union([m.select("doc", "copy", start.alias("start"), "length", "passage") for m in matches])


def find_contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """(key, n_words, n_hit, items) of every document: its words, those hit, and the items found, sorted as strings."""
    rows = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("copy"), words_of(F.col(text)).alias("words"))
    windows = materialise(_windows(items, item_key, item_text, window))
    lengths = windows.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("width")).distinct().orderBy("width")
    widths = [r["width"] for r in lengths.collect()] or [SHINGLE_WORDS]
    found = materialise(_found(rows, materialise(_anchored(windows, rows, widths)), widths))
    doc = ["doc", "copy"]
    before = F.max(F.col("start") + F.col("length")).over(Window.partitionBy(*doc).orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1))
    newly = F.col("start") + F.col("length") - F.greatest("start", F.coalesce("before", F.lit(0)))
    hits = found.withColumn("before", before).groupBy(*doc).agg(F.sum(F.greatest(newly, F.lit(0))).alias("n_hit"))
    named = join_small(found.select(*doc, "passage").distinct(), windows.select("passage", "item"), "passage")
    listed = named.groupBy(*doc).agg(F.array_sort(F.collect_set("item")).alias("items"))
    marks = hits.join(listed, [hits[c].eqNullSafe(listed[c]) for c in doc], "left").select(hits["doc"].alias("d"), hits["copy"].alias("c"), "n_hit", "items")
    counted = rows.select("doc", "copy", F.size("words").cast("long").alias("n_words"))
    marked = join_small(counted, marks, F.col("doc").eqNullSafe(F.col("d")) & (F.col("copy") == F.col("c")), "left")
    none = F.array().cast("array<string>")
    return marked.select(F.col("doc").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"))
