"""Contexts learned from addresses."""

from __future__ import annotations

from meteorica.llm.personal_data import find_personal_data


def test_addresses_in_texts_without_digits_teach_their_context(spark):
    # Names and addresses are made up for the test.
    names = ("ada", "ben", "cleo", "dan", "eva", "finn", "gus", "hal", "ida", "jon")
    texts = [f"Please write to {name}@example.org" for name in names] + ["Please write to user48213"]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("doc_id = 10").first()
    assert [tuple(s) for s in found.spans] == [("context", 16, 25)]
