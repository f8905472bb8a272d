from tradeflow.workspace import new_job_dir, shared_dir


def test_jobs_write_under_the_session_checkpoint_folder(spark):
    root = shared_dir(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    first, second = new_job_dir(spark, "report"), new_job_dir(spark, "report")
    assert first.startswith(f"{root}/tradeflow/report/") and first != second
