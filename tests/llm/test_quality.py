from rowtide.llm.quality import drop_low_quality, evaluate_quality


def test_plan_has_no_python_udfs_or_shuffles(spark, small_corpus):
    docs_df = spark.read.parquet(f"{small_corpus}/documents.parquet")
    for result_df in (
        evaluate_quality(docs_df).filter("kept"),
        drop_low_quality(docs_df),
    ):
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
