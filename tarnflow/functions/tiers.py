"""Binning of numeric values into named tiers."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


@dataclass(frozen=True)
class Tiers:
    """Tier labels for zero, for ascending exclusive upper bounds, and for all remaining values."""

    zero: str
    under: tuple[tuple[float, str], ...]
    top: str

    def of(self, col: Column | str) -> Column:
        """Return the tier label. Null maps to `zero`, negatives to the first bin, NaN to `top`."""
        value = coalesce(col, lit(0))
        tier = when(value == 0, self.zero)
        for upper_bound, label in self.under:
            tier = tier.when(value < upper_bound, label)
        return tier.otherwise(self.top)
