"""Feed definitions used by the generic jobs. To add a feed, create a new `Feed` instance."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tarnflow.functions import payloads

type Transform = Callable[[DataFrame], DataFrame]

_FIELD_READERS = {
    "string": payloads.as_string,
    "text": payloads.as_text,
    "double": payloads.as_double,
    "bigint": payloads.as_bigint,
}


def typed_fields(field_types: Mapping[str, str], *names: str) -> list[Column]:
    """Extract the named payload fields from the parsed `fields` column as typed columns.

    Defaults to all fields in `field_types`.
    """
    fields = col("fields")
    return [
        _FIELD_READERS[field_types[name]](fields[name]).alias(name)
        for name in names or field_types
    ]


@dataclass(frozen=True)
class Rollup:
    """An aggregate table in the processed zone.

    `finish` converts a feed's subtotals to output rows, with `n_rows` counting the raw rows in
    each. `order` applies only to reports; storage does not preserve row order, so writes are not
    sorted. `ignores` lists raw text columns that are subtotal grouping keys only because other
    rollups need them.
    """

    name: str
    partition: str
    finish: Transform
    order: Callable[[], list[Column]]
    ignores: tuple[str, ...] = ()


@dataclass(frozen=True)
class Feed:
    """The pipeline definition for one record type, from input files to the processed zone.

    Attributes:
        name: The name of the message stream.
        table: The name of the table in the raw zone.
        partition: The partition column of the raw table.
        fields: The known payload fields and their types: 'double', 'bigint', 'string', or 'text',
            which accepts a value of any type verbatim.
        to_messages: Converts files (`source_id`, `body`) to rows of `source_id`, `position`,
            `partition_key`, `payload` and `error_type`, which is null for rows valid to send.
        transform: Takes messages (`payload`, `arrived_at`) and adds the JSON `line` to land, the
            partition column, and `error_type`, which is null for rows valid to land.
        subtotals: Pre-aggregates raw rows into counts and sums, so all `rollups` can be derived
            from one scan. `n_rows` counts the raw rows. Numeric columns must be additive across
            subsets of the table; all other columns are grouping keys.
        rollups: The tables that the feed maintains in the processed zone.
    """

    name: str
    table: str
    partition: str
    fields: Mapping[str, str]
    to_messages: Transform
    transform: Transform
    subtotals: Transform
    rollups: tuple[Rollup, ...]

    def typed(self, *names: str) -> list[Column]:
        """Return the named payload fields as typed columns, defaulting to all known fields."""
        return typed_fields(self.fields, *names)
