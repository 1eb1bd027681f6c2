"""Stages of the corpus pipeline on small made-up texts."""

from corpus_pipeline import drop_near_copies


def test_texts_equal_to_four_fifths_are_near_copies(spark):
    words = [f"w{i}" for i in range(58)]
    edited = [*words[:30], "edit", *words[31:]]  # 49 of 59 shingles are common, 83 %
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, "other text")], "doc_id bigint, text string")
    assert sorted(r.doc_id for r in drop_near_copies(spark, docs, "").collect()) == [1, 3]


def test_rows_loaded_twice_leave_one(spark):
    twice = [(1, "one text"), (2, "two texts here"), (3, "two texts here"), (4, ""), (5, None), (None, "no number")] * 2
    docs = spark.createDataFrame([*twice, (6, "once"), (None, "another without number")], "doc_id bigint, text string")
    got = [tuple(r) for r in drop_near_copies(spark, docs, "").collect()]
    want = [(1, "one text"), (2, "two texts here"), (4, ""), (5, None), (6, "once"), (None, "no number"), (None, "another without number")]
    assert sorted(got, key=str) == sorted(want, key=str)
