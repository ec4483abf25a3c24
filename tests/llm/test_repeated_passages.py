"""Passages that many documents share and an earlier one only quotes or repeats very often."""

from __future__ import annotations

from pyspark.sql import functions as F

from meteorica.llm.repeated_passages import _reference, _shared_anchors, remove_repeated


def test_a_short_quote_in_an_earlier_document_removes_nothing(spark):
    passage = [f"shared{k}" for k in range(200)]
    own = lambda i, part: [f"{part}{i}x{k}" for k in range(60)]
    docs = [(1, own(1, "a") + passage[80:125] + own(1, "b"))] + [(i, own(i, "a") + passage + own(i, "b")) for i in range(2, 42)]
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in docs], "doc_id long, text string")
    removed = {r.doc_id: r.n_removed for r in remove_repeated(table).collect()}
    assert removed == {1: 0, 2: 0} | dict.fromkeys(range(3, 42), 200)


def test_a_passage_repeated_in_one_document_does_not_grow_the_reference(spark):
    passage = [f"shared{k}" for k in range(100)]
    often = [w for k in range(400) for w in [f"between{k}", *passage]]
    docs = [(1, " ".join(often))] + [(i, " ".join([f"own{i}", *passage])) for i in range(2, 42)]
    texts = spark.createDataFrame(docs, "doc_id long, text string")
    first, passages = _reference(texts.withColumn("key", F.col("doc_id")), _shared_anchors(texts.withColumn("key", F.col("doc_id")), 50), 50)
    assert 0 < sum(map(len, passages)) <= len(first) * 26 * 50
    removed = {r.doc_id: r.n_removed for r in remove_repeated(texts).collect()}
    assert removed == {1: 0} | dict.fromkeys(range(2, 42), 100)
