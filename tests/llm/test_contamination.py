"""Benchmark passages in documents, against reference SQL and a plain search."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from meteorica.llm import contamination, jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, items, size):
    """(words, hit words, items) of one text by trying every window at every place."""
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        all_words = words(item_text)
        for i in range(max(1, len(all_words) - size + 1) if all_words else 0):
            window = all_words[i : i + size]
            for at in range(len(doc) - len(window) + 1):
                if doc[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_reference_sql(spark, data_root, folder):
    db = duckdb.connect()
    for name in ("documents", "benchmark"):
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root}/{folder}/{name}.parquet')")
    expected = Counter(db.execute(jobs.CONTAMINATED_DOCUMENTS_SQL).fetchall())
    got = Counter(map(tuple, jobs.contaminated_documents(spark, f"{data_root}/{folder}").collect()))
    assert got == expected and any(row[-1] for row in expected)


@pytest.mark.parametrize("block_rows", [5, contamination.BLOCK_ROWS])
def test_small_vocabulary_matches_plain_search(spark, monkeypatch, block_rows):
    monkeypatch.setattr(contamination, "BLOCK_ROWS", block_rows)
    random.seed(5)
    text = lambda n: " ".join(random.choice(["a", "B", "b", "É", "é", "x9", "\U0001d51e"]) for _ in range(n))
    items = [(1, text(9)), (2, text(5)), (10, text(4)), (3, text(3)), (4, "a b"), (5, "É"), (6, None), (7, " ,;"), (8, text(9)), (8, "x9 x9"), (None, "b b b")]
    docs = [(i, text(random.randint(0, 60))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "..."), (103, "A-b_B\nÉ"), (None, "a b b b"), (7, docs[7][1]), (7, "a B"), (104, "a " * 3000)]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("clash") for c in ("words", "copy", "items", "n_hit", "shingle")})
    found = contamination.find_contamination(table, spark.createDataFrame(items, "item_id long, text string"), window=4)
    named = [(i, t) for i, t in items if i is not None]
    expected = Counter()
    for i, t in docs:
        n, hit, _ = plain_search(t, items, 4)
        expected[(i, n, hit, tuple(plain_search(t, named, 4)[2]))] += 1
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found.collect()) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert contamination.find_contamination(docs.limit(0), items).collect() == []
    assert [tuple(r) for r in contamination.find_contamination(docs, items.limit(0)).collect()] == [(1, 3, 0, [])]
