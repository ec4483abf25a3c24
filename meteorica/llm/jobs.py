"""Jobs that run the text operators over a folder of tables with their production settings.

Each takes a session and the folder that holds ``documents.parquet``, ``embeddings.parquet``
and ``pages.parquet``, and returns its whole result.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteorica.llm import (
    clustering,
    contamination,
    language_id,
    near_copies,
    neighbours,
    packing,
    personal_data,
    quality_bands,
    repeated_passages,
    similar_lines,
    source_mixing,
    warc,
    whitening,
)
from meteorica.session import materialise, new_version_dir

# Reference SQL for contaminated_documents.
CONTAMINATED_DOCUMENTS_SQL = Path(__file__).with_name("contaminated_documents.sql").read_text()

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
NEIGHBOURS = 5


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every vector whose id is divisible by 50."""
    vectors = read(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors, NEIGHBOURS)
    return neighbours.nearest(vectors.where("vec_id % 50 = 0"), index, NEIGHBOURS)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    folder = new_version_dir(spark, "warc")
    warc.write_archive(read(spark, data_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack(read(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data found in every document."""
    found = personal_data.find_personal_data(read(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *map(count, personal_data.KINDS[:4]), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict of the compression bands for every document."""
    return quality_bands.judge(read(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, named by its least id."""
    return near_copies.group_near_copies(read(spark, data_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds."""
    left = repeated_passages.remove_repeated(read(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that resemble an earlier line of the corpus."""
    return similar_lines.remove_similar_lines(read(spark, data_dir, "documents"))


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_weights(docs: DataFrame) -> DataFrame:
    """Sources in code-point order, null last, weigh 3, 1 and 2 in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turns = F.array(*map(F.lit, SOURCE_WEIGHTS))
    return docs.select("source").distinct().select("source", F.get(turns, place % len(SOURCE_WEIGHTS)).alias("weight"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    sizes = materialise(read(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("size")))
    mixed = source_mixing.mix(sizes, F.col("size"), source_weights(sizes))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding."""
    return whitening.whiten(read(spark, data_dir, "embeddings"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items, and which items those are."""
    found = contamination.find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, (F.col("n_hit") > 0).alias("contaminated"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding after ten rounds from eight seeded centroids."""
    return clustering.cluster(read(spark, data_dir, "embeddings"))
