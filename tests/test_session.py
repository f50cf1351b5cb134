"""Job outputs go under the shared folder the session names."""

from __future__ import annotations

from postlens import session as S


def test_work_paths_live_under_the_shared_folder(spark):
    base = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert S.shared_dir(spark) == base
    a, b = S.work_path(spark, "report"), S.work_path(spark, "report")
    assert a != b and a.startswith(base + "/postlens/report-")
    assert spark.sparkContext.getCheckpointDir()


def test_checkpointed_cuts_lineage(spark):
    df = S.checkpointed(spark.range(0, 10).selectExpr("id * 2 AS x"))
    assert "LogicalRDD" in df._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.x for r in df.collect()) == list(range(0, 20, 2))
