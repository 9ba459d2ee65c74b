"""Catalog jobs that run on the named input tables in a temporary lake."""

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.catalog import crawler
from tarnflow.catalog.partitions import (
    get_non_empty_partitions,
    compute_partition_stats,
    register_line_tables,
)
from tarnflow.energy.feed import ENERGY
from tarnflow.feed import Feed, Rollup
from tarnflow.games.feed import GAMES
from tarnflow.games.rollups import BY_YEAR
from tarnflow.lake import Lake
from tarnflow.session import run_concurrently
from tarnflow.sinks.raw_zone import restore_objects
from tarnflow.sources.tables import read_for_parsing, read_table

FIRST_CRAWL = datetime(2026, 4, 1, tzinfo=UTC)

RECENT_DEVELOPERS_SQL = """
SELECT release_year,
       developer,
       count(*) AS n_rows,
       count(DISTINCT nullif(appid, '')) AS n_games,
       avg(price) FILTER (WHERE abs(price) < double('Infinity')) AS avg_price,
       max(recommendations) AS max_recommendations
FROM games
WHERE release_year IN ('2024', '2025')
GROUP BY release_year, developer
"""

RECORDS_AGAINST_YEAR_SQL = """
SELECT record_id,
       appid,
       release_year,
       avg_price AS year_avg_price,
       try_divide(price, avg_price) AS price_index,
       try_divide(recommendations, avg_recommendations) AS recommendations_index
FROM (SELECT DISTINCT record_id, appid, release_year, price, recommendations FROM games)
LEFT JOIN games_by_year USING (release_year)
"""

ZONE_RECONCILIATION_SQL = """
WITH totals AS (
    SELECT 'energy_monthly' AS rollup_name, left(timestamp_origen, 7) AS member,
           valor AS raw, NULL AS processed
    FROM readings
    UNION ALL
    SELECT 'energy_monthly', fecha, NULL, valor_total
    FROM energy_monthly
    UNION ALL
    SELECT 'games_by_year', release_year, recommendations, NULL
    FROM games
    UNION ALL
    SELECT 'games_by_year', release_year, NULL, total_recommendations
    FROM games_by_year
)
SELECT rollup_name,
       member,
       count(raw) AS n_raw_values,
       sum(raw) AS raw_total,
       sum(processed) AS processed_total
FROM totals
GROUP BY rollup_name, member
"""


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the archived raw zone's schema without restoring files or registering tables."""
    return crawler.infer_archived_columns(
        read_for_parsing(spark, data_dir, "lake_objects")
    )
