"""Keys held by very many documents, on rows made up for the tests."""

from tempest.llm.frequent import PARTS, frequent_keys, in_parts, sample_of


def test_rows_of_a_frequent_key_are_dealt_over_many_parts(spark):
    docs = spark.range(4000).withColumnRenamed("id", "doc_id")
    rows = docs.selectExpr("explode(array(-1, -2, doc_id div 2)) key", "if(key = -2, 7, doc_id) owner")
    frequent = frequent_keys(rows, "key", "owner")
    assert [r.key for r in frequent.collect()] == [-1]  # all rows of -2 have one owner
    parts = in_parts(rows, frequent, "key", "owner").groupBy("key", "part").count().collect()
    hot = [r["count"] for r in parts if r.key == -1]
    assert sum(hot) == 4000 and len(hot) > PARTS * 0.9 and max(hot) < 20
    assert all(r.part == 0 for r in parts if r.key != -1)


def test_a_sample_is_bounded_and_whole_for_small_tables(spark):
    docs = spark.range(100_000).withColumnRenamed("id", "doc_id")
    assert 4_500 < sample_of(docs).count() < 5_700
    assert sample_of(docs.filter("doc_id < 50")).count() == 50
    assert sample_of(docs.filter("doc_id < 0")).count() == 0
