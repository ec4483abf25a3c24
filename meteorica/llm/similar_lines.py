"""Removal of lines that repeat or resemble an earlier line, with Spark's own functions only.

A line is the set of its words (the parts between spaces).  A line goes when an earlier line of
the corpus, by document id and place, has the same text or a word set with a Jaccard similarity
of at least ``least``.  The join is exact:

* equal lines are found by a distributed minimum, and only the first of them goes on;
* words are ordered from rare to frequent by a table of counts over the whole corpus.  The table
  has a fixed number of cells, words that share one share its count: any order gives right
  results, a better one just fewer candidates;
* two similar sets share one of their first words in this order (prefix filter).  What follows the
  first word that they share must be long enough for both sizes (length and positional filter), and
  sketches of the sets must not differ too much;
* the word sets of what is left are compared in full.

Lines without a word stay and remove nothing.  Null texts stay null.  Rows that repeat an id are
told apart by their text; rows that repeat both are one document and keep the same lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteorica.operators.joins import join_small, small_side
from meteorica.session import materialise, new_version_dir

MIN_SIMILARITY = 0.8
# Log 2 of the cells in the table of word counts.
COUNT_BITS = 18
# Lines with two rare words in common with more lines than this meet the first of them early.
COMMON_LINES = 64
# Lines of so many different words have a second sketch.
LONG_LINE = 56
PLACE = ("doc", "copy", "i")


def _words(line: Column) -> Column:
    """The hashes of a line's different words."""
    hashes = F.transform(F.split(line, " "), lambda w: F.xxhash64(w))
    return F.array_distinct(F.array_remove(hashes, F.xxhash64(F.lit(""))))


def _cell(word: Column) -> Column:
    return F.shiftrightunsigned(word, 64 - COUNT_BITS)


def _stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the shared folder, where it takes less room than a checkpoint."""
    path = new_version_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _marked(i: Column) -> Column:
    """Whether ``marks`` has line ``i``; takes equally long for every line."""
    return F.coalesce(F.substring("marks", i + 1, F.lit(1)) == F.lit("1").cast("binary"), F.lit(False))


def _mark(docs: DataFrame, lines: DataFrame, how: str = "left") -> DataFrame:
    """``docs`` with a column ``marks``: a byte a line, "1" for those in ``lines``."""
    listed = lines.groupBy(F.col("doc").alias("d"), F.col("copy").alias("c")).agg(F.sort_array(F.collect_set("i")).alias("places"))
    gaps = F.zip_with("places", F.concat(F.array(F.lit(-1)), "places"), lambda i, before: F.concat(F.repeat(F.lit("0"), i - before - 1), F.lit("1")))
    marks = listed.select("d", "c", F.array_join(gaps, "").cast("binary").alias("marks"))
    return join_small(docs, marks, (F.col("doc") == F.col("d")) & (F.col("copy") == F.col("c")), how).drop("d", "c")


def _lines(docs: DataFrame) -> DataFrame:
    """(doc, copy, i, line) of all lines with a word, and the marks of their document if it has any."""
    marks = [c for c in docs.columns if c == "marks"]
    return docs.select("doc", "copy", *marks, F.posexplode(F.split("text", "\n")).alias("i", "line")).where(F.trim("line") != "")


def _count_table(docs: DataFrame) -> bytearray:
    """One letter a cell that grows with the logarithm of the cell's number of words."""
    spark = docs.sparkSession
    words = docs.select(F.explode(F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")).alias("w")).select(_cell(F.xxhash64("w")).alias("cell"))
    counts = words.groupBy("cell").count().unionByName(spark.range(1 << COUNT_BITS).select(F.col("id").alias("cell"), F.lit(0).cast("long").alias("count")))
    letters = counts.groupBy("cell").agg(F.char((F.lit(33) + F.floor(2 * F.log2(F.sum("count") + 1))).cast("long")).alias("letter"))
    row = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("cell", "letter"))), lambda x: x["letter"]), "")
    blocks = letters.groupBy(F.shiftright("cell", 9).alias("block")).agg(row.alias("row"))
    whole = blocks.agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "row"))), lambda x: x["row"]), ""))
    return bytearray(whole.first()[0].encode("ascii"))


def _ordered(line: Column, table: bytearray) -> Column:
    """A line's different words from rare to frequent, each as its letter before its hash."""
    letter = lambda w: F.ascii(F.substring(F.lit(table), _cell(w).cast("int") + 1, F.lit(1)).cast("string")).cast("long")
    code = lambda w: F.shiftleft(letter(w), 56).bitwiseOR(F.shiftrightunsigned(w, 8))
    return F.sort_array(F.transform(_words(line), code))


def _sketch(words: Column) -> Column:
    """64 bits, each telling whether an odd number of words falls on it.

    Two sketches differ in at most as many bits as there are words in one set only.
    """
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(F.lit(63)).cast("int"))))


def _differing_bits() -> Column:
    """In how many bits the sketches of lines a and b differ.

    ``half`` is the sketch of about half of a long line's words; without it, ``sketch`` is that of
    the others.  Two long lines are compared by both halves, which tells more.
    """
    whole = F.col("a.sketch").bitwiseXOR(F.col("b.sketch"))
    half = F.col("a.half").bitwiseXOR(F.col("b.half"))
    long = F.least("a.n", "b.n") >= LONG_LINE
    return F.when(long, F.bit_count(whole.bitwiseXOR(half)) + F.bit_count(half)).otherwise(F.bit_count(whole))


def _equal_lines(lines: DataFrame) -> DataFrame:
    """(doc, copy, i) of lines with an equal line before them."""
    keyed = _stored(lines.select(*PLACE, F.xxhash64("line").alias("h"), F.xxhash64("line", F.lit(1)).alias("g")), "line-hashes")
    place = F.struct(*PLACE)
    firsts = keyed.groupBy("h", "g").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return join_small(keyed, firsts, ["h", "g"]).where(place != F.col("first")).select(*PLACE)


def _sets(lines: DataFrame, table: bytearray, least: float) -> DataFrame:
    """(doc, copy, i, n, sketch, half, prefix): what the filters need to know of each line."""
    # Words pass through a generator of one row, so that no later column works them out again.
    sets = lines.select(*PLACE, F.explode(F.array(_ordered(F.col("line"), table))).alias("words"))
    size = F.size("words")
    prefix = F.slice("words", F.lit(1), size - F.ceil(size * F.lit(least) - 1e-9).cast("int") + 1)
    half = F.when(size >= LONG_LINE, _sketch(F.filter("words", lambda w: w.bitwiseAND(F.lit(64)) != 0))).otherwise(F.lit(0).cast("long"))
    return _stored(sets.select(*PLACE, size.alias("n"), _sketch(F.col("words")).alias("sketch"), half.alias("half"), prefix.alias("prefix")), "line-sets")


def _by_word(sets: DataFrame, least: float) -> DataFrame:
    """A row for each prefix word.

    ``reach`` is the largest size of a similar set if this is the first word that both have: all
    words that they share are among those from here on.  Lines with ``sign`` -1 have a negative one.
    """
    rows = sets.select(*PLACE, "n", "sketch", "half", "sign", F.posexplode("prefix").alias("at", "word"))
    reach = F.floor((F.col("n") - F.col("at")) * F.lit((1 + least) / least) - F.col("n") + 1e-6).cast("int")
    return rows.select("word", *PLACE, "n", "sketch", "half", (F.col("sign") * reach).alias("reach"))


def _by_rare_words(sets: DataFrame, least: float) -> DataFrame:
    """A row for any two of three words of the prefix, as ``word``; for each word of a shorter prefix.

    The three have the least hashes.  Most variants of a line have two of them in common with it,
    and lines on other matters seldom do.
    """
    hashes = F.transform("prefix", lambda w: w.bitwiseAND(F.lit((1 << 56) - 1)))
    least_hashes = sets.select(*PLACE, "n", "sketch", "half", F.slice(F.array_sort(hashes), 1, 3).alias("w"))
    pair = lambda i, j: F.xxhash64(F.get("w", F.lit(i)), F.get("w", F.lit(j)))
    keys = F.when(F.size("w") < 3, F.col("w")).otherwise(F.array(pair(0, 1), pair(0, 2), pair(1, 2)))
    reach = F.floor(F.col("n") / F.lit(least) + 1e-6).cast("int")
    return least_hashes.select(F.explode(keys).alias("word"), *PLACE, "n", "sketch", "half", reach.alias("reach"))


def _variants(sets: DataFrame, least: float) -> DataFrame:
    """:func:`_by_rare_words` of the words that more than ``COMMON_LINES`` lines have in common."""
    rows = _by_rare_words(sets, least)
    return join_small(rows, rows.groupBy("word").count().where(F.col("count") > COMMON_LINES).select("word"), "word")


def _candidates(later: DataFrame, earlier: DataFrame, least: float) -> DataFrame:
    """Pairs of a line and an earlier one that share a word of their prefixes and pass all filters.

    Lines of ``later`` with a negative reach are in no pair.
    """
    a, b = later.alias("a"), earlier.alias("b")
    differs = _differing_bits()
    passes = (
        (F.col("b.n") <= F.col("a.reach"))
        & (F.col("a.n") <= F.abs("b.reach"))
        & (differs <= (F.col("a.n") + F.col("b.n")) * F.lit((1 - least) / (1 + least)) + 1e-6)
        & (F.struct("b.doc", "b.copy", "b.i") < F.struct("a.doc", "a.copy", "a.i"))
    )
    columns = [F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in "ab" for c in PLACE]
    return materialise(a.join(b, (F.col("a.word") == F.col("b.word")) & passes).select(*columns, differs.alias("differs")).distinct())


def _resembling(sets: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """(doc, copy, i) of lines that resemble an earlier line.

    Lines with very many variants first meet the first line that has two rare words in common with
    them.  Variants mostly resemble the first form, so they make few pairs.  Then all lines that are
    left meet all others with a word of theirs.
    """
    rows = _variants(sets, least)
    first = rows.groupBy("word").agg(F.min(F.struct(*PLACE, "n", "sketch", "half", "reach")).alias("f")).select("word", "f.*")
    gone = materialise(_verified(_candidates(rows, small_side(first), least), docs, least))
    # Both sides of the second join are one table, so it is shuffled once.
    marked = join_small(sets, gone.withColumn("sign", F.lit(-1)), list(PLACE), "left")
    rows = _by_word(marked.withColumn("sign", F.coalesce("sign", F.lit(1))), least)
    return gone.unionByName(_verified(_candidates(rows, rows, least), docs, least))


def _line_words(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc, copy, i, words) of the lines in ``pairs``."""
    sides = [pairs.select(*(F.col(f"{s}_{c}").alias(c) for c in PLACE)) for s in "ab"]
    lines = _lines(_mark(docs, sides[0].unionByName(sides[1]), "inner")).where(_marked(F.col("i")))
    return materialise(lines.select(*PLACE, _words(F.col("line")).alias("words")).dropDuplicates(PLACE))


def _similar(pairs: DataFrame, words: DataFrame, least: float) -> DataFrame:
    """(doc, copy, i) of lines that are similar enough to a line they are paired with."""
    side = lambda s: words.select(*(F.col(c).alias(f"{s}_{c}") for c in ("doc", "copy", "i", "words")))
    both = pairs.join(side("a"), ["a_doc", "a_copy", "a_i"]).join(side("b"), ["b_doc", "b_copy", "b_i"])
    shared = F.size(F.array_intersect("a_words", "b_words"))
    similar = shared >= F.lit(least) * (F.size("a_words") + F.size("b_words") - shared) - 1e-9
    return both.where(similar).select("a_doc", "a_copy", "a_i").distinct()


def _verified(pairs: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """(doc, copy, i) of lines with a similar line before them.

    One match is enough for a line to go, so each line is compared with its most promising
    candidate first, and only those that it doesn't resemble with all their others.
    """
    words = _line_words(pairs, docs)
    line = ["a_doc", "a_copy", "a_i"]
    best = pairs.groupBy(*line).agg(F.min(F.struct("differs", "b_doc", "b_copy", "b_i")).alias("b")).select(*line, "b.*")
    gone = materialise(_similar(best, words, least))
    rest = pairs.join(gone, line, "left_anti").join(best, [*line, "b_doc", "b_copy", "b_i"], "left_anti")
    gone = gone.unionByName(_similar(rest, words, least))
    return gone.select(*(F.col(f"a_{c}").alias(c) for c in ("doc", "copy", "i")))


def _documents(docs: DataFrame, key: str, text: str, kept: list[str]) -> DataFrame:
    """(row, doc, copy, text): ``copy`` is 0 unless rows with different texts have the same id."""
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(key).alias("doc"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    repeated = whole.groupBy(F.col("doc").alias("d")).agg(F.min("hash").alias("lo"), F.max("hash").alias("hi")).where("lo < hi").select("d")
    copy = F.when(F.col("doc").isNull() | F.col("d").isNotNull(), F.col("hash")).otherwise(F.lit(0).cast("long"))
    return join_small(whole, repeated, F.col("doc") == F.col("d"), "left").select("row", "doc", copy.alias("copy"), "text")


def remove_similar_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with its later similar lines taken out of ``text``, and ``n_lines`` and ``n_removed``.

    Columns of the last two names are replaced; all others are kept.
    """
    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    whole = _documents(docs, key, text, kept)
    rows = whole.select("doc", "copy", "text")
    equal = materialise(_equal_lines(_lines(rows)))
    first = _lines(_mark(rows, equal)).where(~_marked(F.col("i")))
    sets = _sets(first, _count_table(rows), least)
    gone = materialise(equal.unionByName(_resembling(sets, rows, least)).distinct())
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda line, i: ~_marked(i))
    removed = F.coalesce(F.length(F.replace(F.col("marks").cast("string"), F.lit("0"), F.lit(""))), F.lit(0))
    new_text = F.when(F.col("marks").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    columns = [new_text.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in kept]
    counts = (F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"), removed.cast("long").alias("n_removed"))
    return _mark(whole, gone).select(*columns, *counts)
