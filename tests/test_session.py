"""Test Spark session config restoration and concurrent job execution."""

import pytest

from tarnflow.session import run_concurrently, preferring

UNSET_CONFIG_KEY = "spark.sql.files.openCostInBytes"
USER_SET_CONFIG_KEY = "spark.sql.shuffle.partitions"


def test_preferred_config_respects_user_settings_and_resets_after_last_context_exits(
    spark,
):
    user_value = spark.conf.get(USER_SET_CONFIG_KEY)
    first, second = (
        preferring(spark, {UNSET_CONFIG_KEY: "1kb", USER_SET_CONFIG_KEY: 99})
        for _ in range(2)
    )

    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert (
            spark.conf.get(UNSET_CONFIG_KEY),
            spark.conf.get(USER_SET_CONFIG_KEY),
        ) == ("1kb", user_value)
    assert (
        spark.conf.get(UNSET_CONFIG_KEY, None),
        spark.conf.get(USER_SET_CONFIG_KEY),
    ) == (None, user_value)


def test_concurrent_jobs_preserve_result_order_and_propagate_exceptions(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: 1) == [5, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
