"""Read whole input files as (`source_id`, `body`) rows.

Files are either stored individually in a folder and identified by path, or archived as rows of a
Parquet table, which avoids storing millions of small files.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name

from tarnflow.operators.evaluation import spread
from tarnflow.sources.folders import stream_folder
from tarnflow.storage import escape_glob, materialize

WHOLE_FILES = {"wholetext": "true", "recursiveFileLookup": "true"}

_INITIAL_FILE_COUNT = 64


class FileSource(Protocol):
    """A source of data to publish, in the schema that a feed's `to_messages` expects."""

    def stream(self, spark: SparkSession) -> DataFrame: ...


@dataclass(frozen=True)
class InputFiles:
    """Individual UTF-8 files at `location`, or a Parquet archive table if `id_column` is set."""

    location: str
    id_column: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the existing files as a batch."""
        file_format, schema, options = self._layout()
        files = spark.read.load(
            escape_glob(self.location), file_format, schema, **options
        )
        return spread(self._identified(files))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream each file once, including files that arrive later."""
        return self._identified(stream_folder(spark, self.location, *self._layout()))

    def _layout(self) -> tuple[str, str, dict[str, str]]:
        if self.id_column:
            return "parquet", f"{self.id_column} bigint, body string", {}
        return "text", "body string", WHOLE_FILES

    def _identified(self, files: DataFrame) -> DataFrame:
        source_id = col(self.id_column) if self.id_column else input_file_name()
        return files.select(source_id.alias("source_id"), "body")


def read_first_records(
    files: DataFrame,
    parse_records: Callable[[DataFrame], DataFrame],
    position_column: str,
    limit: int,
) -> DataFrame:
    """Return the first `limit` parsed records, ordered by `source_id` and `position_column`.

    File bodies are read for an ID range that starts small and grows until the limit is reached,
    so the cost scales with `limit` rather than the input size.
    """
    source_id = col("source_id")
    n_files = _INITIAL_FILE_COUNT
    while True:
        lowest_ids = files.select(source_id).orderBy(source_id).limit(n_files)
        n_found, max_id = lowest_ids.agg(count("*"), F.max(source_id)).first()
        records = parse_records(
            files.filter(source_id.isNull() | (source_id <= max_id))
        )
        first_records = materialize(
            records.orderBy(source_id, position_column).limit(limit), "first-records"
        )
        if n_found < n_files or first_records.count() == limit:
            return first_records
        n_files *= 8
