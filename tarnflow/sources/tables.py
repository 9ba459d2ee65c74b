"""Named input tables for each stage, stored as `<name>.parquet` in a single data folder."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.operators.evaluation import spread
from tarnflow.sources.files import InputFiles
from tarnflow.sources.messages import MESSAGE_SCHEMA

SCHEMAS = {
    "demand_documents": "document_id bigint, file_name string, fetched_at timestamp, body string",
    "catalog_files": "file_id bigint, file_name string, uploaded_at timestamp, body string",
    "energy_messages": MESSAGE_SCHEMA,
    "game_messages": MESSAGE_SCHEMA,
    "partner_messages": MESSAGE_SCHEMA,
    "transform_batches": (
        "batch_id bigint, stream_name string, invoked_at timestamp, "
        "records array<struct<record_id: string, data: string>>"
    ),
    "failed_records": (
        "failure_id bigint, stream_name string, record_id bigint, arrived_at timestamp, "
        "error_folder string, attempts int, data string"
    ),
    "lake_objects": "object_id bigint, object_path string, written_at timestamp, body string",
    "raw_readings": (
        "record_id bigint, tipo string, valor double, timestamp_origen string, "
        "porcentaje double, processing_date date"
    ),
    "raw_games": (
        "record_id bigint, appid string, name string, release_date string, genres string, "
        "categories string, price double, recommendations bigint, developer string, "
        "publisher string, processing_timestamp timestamp, release_year string"
    ),
    "studio_credits": (
        "credit_id bigint, appid string, role string, studio_name string, submitted_at timestamp"
    ),
}

# Maps each stream name to its message table.
MESSAGE_TABLES = {"energy": "energy_messages", "games": "game_messages"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, distributing even a small one across all cores for expensive per-row work."""
    return spread(read_table(spark, data_dir, name))


def demand_documents(data_dir: str) -> InputFiles:
    return InputFiles(table_path(data_dir, "demand_documents"), "document_id")


def catalog_files(data_dir: str) -> InputFiles:
    return InputFiles(table_path(data_dir, "catalog_files"), "file_id")
