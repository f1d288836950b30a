"""Joins of texts with stored tables."""

from cadenza.llm.batches import divided, stored, with_small, with_some


def test_only_rows_with_a_partner_are_shuffled(spark):
    rows = spark.createDataFrame([(i, i % 3, f"text {i}") for i in range(3000)] + [(None, 1, "no id"), (5, 2, None), (5, 2, None)],
                                 "doc_id long, tag int, text string")
    few = stored(spark.createDataFrame([(i, i % 3, [i]) for i in range(5, 3000, 100)] + [(5, 2, [0]), (9999, 0, [1])],
                                       "doc_id long, tag int, spans array<long>"))
    some, others = divided(rows, few, ["doc_id", "tag"])
    assert 32 <= some.count() < 100
    assert some.count() + others.count() == rows.count()
    found = with_some(rows, few, ["doc_id", "tag"], most=0)
    wanted = with_small(rows, few, ["doc_id", "tag"])
    assert found.columns == wanted.columns
    assert sorted(found.collect(), key=str) == sorted(wanted.collect(), key=str)
    assert found.where("spans is not null").count() == 35
