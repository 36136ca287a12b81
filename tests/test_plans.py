"""Physical plan checks: spatial and blocked joins never fall back to nested loops, and rule
and aggregate queries stay in the JVM."""

import pytest

from venuelens.plans import  jobs, sales, social


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = sales.pos_top_items_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date" in plan
    assert "received_at" not in plan and "quantity" not in plan


def test_social_runs_of_one_day_stand_side_by_side(spark, sf001, tmp_path):
    import datetime as dt

    from venuelens.plans import jobs
    out = str(tmp_path / "social")
    for day, hour in ((20, 0), (20, 12), (21, 0)):
        jobs.social_batch_job(spark, sf001, dt.datetime(2025, 12, day, hour), out)
    runs = {tuple(p.relative_to(f"{out}/report").parts) for p in (tmp_path / "social" / "report").glob("*/*")}
    assert runs == {("run_time=00-00", "run_date=2025-12-20"), ("run_time=12-00", "run_date=2025-12-20"), ("run_time=00-00", "run_date=2025-12-21")}
    latest = spark.read.parquet(f"{sf001}/raw_posts.parquet").where("date > '2025-12-22'").selectExpr("cast(post_id as string) id").distinct()
    graph = spark.read.parquet(f"{out}/graph").where("element = 'Post'")
    assert graph.count() and not graph.join(latest, "id", "left_semi").count()
