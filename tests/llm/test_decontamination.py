"""Which rows decontamination drops; texts made up for the test."""

from corpus_pipeline import decontamination

from .test_corpus_operators import prose


def test_rows_with_missing_and_shared_ids(spark, tmp_path):
    passage, clean = " ".join(prose(21, 30)), " ".join(prose(22, 30))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, passage), (None, clean), (5, f"{passage} more"), (5, clean), (6, None)]
    left = decontamination(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert {tuple(r) for r in left.collect()} == {(None, clean), (5, clean), (6, None)} and left.columns == ["doc_id", "text"]
