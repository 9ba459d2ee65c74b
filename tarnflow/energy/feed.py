"""Power demand feed definition used by the generic pipeline jobs."""

from tarnflow.energy.messages import (
    READING_FIELDS,
    documents_to_messages,
    key_by_arrival,
)
from tarnflow.energy.rollups import DAILY, MONTHLY, daily_subtotals
from tarnflow.feed import Feed

ENERGY = Feed(
    name="energy",
    table="readings",
    partition="processing_date",
    fields=READING_FIELDS,
    to_messages=documents_to_messages,
    transform=key_by_arrival,
    subtotals=daily_subtotals,
    rollups=(DAILY, MONTHLY),
)
