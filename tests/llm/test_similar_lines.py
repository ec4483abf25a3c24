"""Line dedup on documents with very many lines."""

from __future__ import annotations

from meteorica.llm import similar_lines


def test_a_document_of_many_lines_keeps_the_first_of_each(spark):
    # Made up for the test: 40,000 equal lines around one that differs, and a near copy of it.
    same, other = "the same line again", "one two three four five six seven eight nine ten"
    text = "\n".join([same] * 20_000 + [other] + [same] * 20_000 + [other + " eleven"])
    rows = spark.createDataFrame([(1, text), (2, same), (3, None)], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in similar_lines.remove_similar_lines(rows).collect()}
    assert found == {1: (f"{same}\n{other}", 40_002, 40_000), 2: ("", 1, 1), 3: (None, 0, 0)}


def test_only_lines_with_two_rare_words_in_common_meet_early(spark):
    # Made up for the test: word 7 stands in 100 lines on other matters, words 3 and 4 in 100 variants.
    others = [(k, 0, 0, 15, 0, 0, [7, 1000 + 2 * k, 1001 + 2 * k]) for k in range(100)]
    variants = [(k, 0, 0, 15, 0, 0, [3, 4, 1000 + 2 * k]) for k in range(100, 200)]
    sets = spark.createDataFrame(others + variants, "doc long, copy long, i int, n int, sketch long, half long, prefix array<long>")
    assert sorted(r.doc for r in similar_lines._variants(sets, 0.8).collect()) == list(range(100, 200))


def test_of_many_variants_of_a_line_the_first_stays(spark):
    # Made up for the test.
    line = " ".join(f"word{k}" for k in range(20))
    rows = spark.createDataFrame([(k, f"{line} variant{k}") for k in range(100)], "doc_id long, text string")
    assert [r.doc_id for r in similar_lines.remove_similar_lines(rows).where("n_removed = 0").collect()] == [0]
