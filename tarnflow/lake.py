"""Directory layout of the data lake."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tarnflow.storage import scratch_folder

RAW_ZONE = "raw"
ERROR_ZONE = "errors"


@dataclass(frozen=True)
class Lake:
    """A data lake root directory with one zone per pipeline stage."""

    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in shared scratch space."""
        return cls(scratch_folder(spark, "lake"))

    @property
    def raw_zone(self) -> str:
        return f"{self.root}/{RAW_ZONE}"

    @property
    def error_zone(self) -> str:
        """Path to rejected records, with one directory per error type."""
        return f"{self.root}/{ERROR_ZONE}"

    def raw(self, table: str) -> str:
        """Return the path to an append-only table of raw records in key=value partitions."""
        return f"{self.raw_zone}/{table}"

    def processed(self, table: str) -> str:
        """Return the path to a Parquet table derived from the raw zone."""
        return f"{self.root}/processed/{table}"

    def stream(self, name: str) -> str:
        """Return the path to a stream of keyed messages awaiting ingestion into the raw zone."""
        return f"{self.root}/streams/{name}"

    def saved_query(self, name: str) -> str:
        """Return the path to the results of a saved SQL query."""
        return f"{self.root}/queries/{name}"

    def catalog(self, database: str) -> str:
        """Return the path to crawled metadata, which later sessions use to re-register tables."""
        return f"{self.root}/catalog/{database}"

    def progress(self, job: str) -> str:
        """Return the path to the checkpoint state that a job resumes from."""
        return f"{self.root}/progress/{job}"
