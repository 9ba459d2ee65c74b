"""Compare every job that can be expressed in plain SQL with its reference query."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tarnflow.expected_sql import load_expected_sql, has_expected_sql
from tarnflow.reports import REPORTS
from tarnflow.sources.tables import table_path
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    run_duckdb,
    collect_tuples,
)


def compare_with_sql(spark, data_dir, name):
    result_df = REPORTS[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, load_expected_sql(name))
    plan = get_executed_plan(result_df)
    for slow_operator in (
        "EvalPython",
        "InPandas",
        "CartesianProduct",
        "NestedLoopJoin",
    ):
        assert slow_operator not in plan


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Return a future per selected comparison, run concurrently because small jobs mostly wait."""
    selected_tests = (
        item
        for item in request.session.items
        if item.function is test_result_equals_sql
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare_with_sql, spark.newSession(), awkward_dir, name)
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.mark.parametrize("name", list(filter(has_expected_sql, REPORTS)))
def test_result_equals_sql(comparisons, name):
    comparisons[name].result()


@pytest.fixture(scope="module")
def crowded_dir(awkward_dir, tmp_path_factory):
    """Copy the tables and add synthetic skew: a third of all readings in one series' last hour."""
    output_dir = tmp_path_factory.mktemp("crowded")
    for table_file in Path(awkward_dir).iterdir():
        (output_dir / table_file.name).write_bytes(table_file.read_bytes())
    readings = pq.read_table(table_path(awkward_dir, "raw_readings"))
    burst_rows = [
        readings.slice(0, 1).to_pylist()[0]
        | {
            "record_id": -n,
            "tipo": "Real:Irregular",
            "valor": 50.0 + n % 97,
            "timestamp_origen": f"2026-04-20T10:{n % 60:02}:0{n % 7}.{n:06}Z",
        }
        for n in range(1, len(readings) // 2)
    ]
    skewed_readings = pa.concat_tables(
        [readings, pa.Table.from_pylist(burst_rows, readings.schema)]
    )
    pq.write_table(skewed_readings, table_path(str(output_dir), "raw_readings"))
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "energy_rolling_hour",
        "energy_daily_mwh",
        "energy_schedule_in_force",
        "energy_spikes",
    ],
)
def test_result_equals_sql_on_skewed_data(spark, crowded_dir, name):
    assert_matches_sql(
        REPORTS[name](spark, crowded_dir), crowded_dir, load_expected_sql(name)
    )


def test_forecast_uses_exact_median_for_skewed_hour(spark, crowded_dir):
    forecast_df = REPORTS["energy_demand_forecast"](spark, crowded_dir).where(
        "tipo = 'Real:Irregular'"
    )
    median_sql = "SELECT median(valor) FROM raw_readings WHERE record_id < 0"
    assert [
        (max(collect_tuples(forecast_df.select("hour_start", "actual")))[1],)
    ] == collect_tuples(run_duckdb(crowded_dir, median_sql))
