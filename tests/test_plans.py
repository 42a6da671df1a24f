"""Physical plans: filters reach the scan, columns are pruned, no Python in the hot path, top-k."""

import pytest

from kiln.plans import jobs

BATCH_JOBS = [
    "machine_metrics", "health_alerts", "ingestion_activity", "health_summary", "run_quality_backfill",
    "validate_events", "rejects_by_rule", "latest_raw", "first_windows", "temperature_trend",
]


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.001"


def test_silver_filters_are_pushed_to_the_scan(spark, sf):
    plan = _plan(jobs.silver(spark, sf))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert len(pushed) == 1
    assert "IsNotNull(machine_id)" in pushed[0]
    for col in ("temperature", "humidity", "vibration"):
        assert f"GreaterThanOrEqual({col}" in pushed[0] and f"LessThanOrEqual({col}" in pushed[0]


def test_raw_projection_reads_only_needed_columns(spark, sf):
    plan = _plan(jobs.select_readings(spark, sf))
    (schema,) = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    for needed in ("machine_id", "temperature", "status", "timestamp"):
        assert needed in schema
    for unneeded in ("humidity", "vibration", "source_file", "ingested_at"):
        assert unneeded not in schema


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, sf, name):
    plan = _plan(getattr(jobs, name)(spark, sf))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["first_windows", "latest_raw", "latest_readings", "latest_errors", "latest_runs"])
def test_top_n_without_global_sort(spark, sf, name):
    plan = _plan(getattr(jobs, name)(spark, sf))
    assert "TakeOrderedAndProject" in plan


def test_window_aggregate_is_partial_before_shuffle(spark, sf):
    plan = _plan(jobs.machine_metrics(spark, sf))
    assert "partial_avg" in plan and "hashpartitioning(machine_id" in plan
