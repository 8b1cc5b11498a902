"""Plan shape: filters reach the scan, limits plan as top-k, no Python in column jobs."""

from cargobay.operators.monitoring import kept_lines
from cargobay.plans import events, inventory, monitoring, users
from frames import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_projection_reach_the_parquet_scan(spark):
    plan = _plan(monitoring.status_breakdown(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(category)" in plan and "EqualTo(category,FrontDoorAccessLog)" in plan
    assert "ReadSchema: struct<status:string,ts:timestamp,category:string>" in plan


def test_latest_scan_filter_is_pushed_as_a_subquery(spark):
    plan = _plan(inventory.object_listing_normalize(spark, data_dir("sf0.01")))
    assert "scan_date" in plan and "Subquery" in plan


def test_top_k_jobs_do_not_sort_everything(spark):
    for df in (monitoring.latest_log_rows(spark, data_dir("sf0.01")),
               inventory.search_files(spark, data_dir("sf0.01")),
               users.users_by_status(spark, data_dir("sf0.01"))):
        assert "TakeOrderedAndProject" in _plan(df)


def test_column_jobs_have_no_python_stage(spark):
    root = data_dir("sf0.01")
    for df in (events.flatten_object_events(spark, root), monitoring.metric_statistics(spark, root),
               inventory.inventory_change_feed(spark, root), users.user_change_feed(spark, root),
               monitoring.alarm_evaluation(spark, root)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInArrow" not in plan


def test_recent_files_read_no_older_scan(spark):
    plan = _plan(inventory.recent_files(spark, data_dir("sf0.01")))
    assert "GreaterThan(scan_date,2026-03-28)" in plan or "GreaterThanOrEqual(scan_date,2026-03-29)" in plan


def test_kept_log_lines_are_chosen_in_the_scan(spark):
    logs = spark.read.parquet(f"{data_dir('sf0.01')}/app_log.parquet")
    plan = _plan(kept_lines(logs, "2026-03-31 12:00:00"))
    assert "GreaterThanOrEqual(timestamp,2026-03-24" in plan and "Exchange" not in plan
