"""Price and popularity tiers for games."""

from pyspark.sql import DataFrame

from tarnflow.functions.tiers import Tiers

# Tier names with their exclusive upper bounds, in dollars and recommendations respectively.
PRICE_TIERS = Tiers(
    "Free", ((10, "Budget"), (30, "Standard"), (60, "Premium")), "Deluxe"
)
POPULARITY_TIERS = Tiers(
    "New", ((100, "Low"), (1_000, "Medium"), (10_000, "High")), "Very High"
)


def with_tiers(games: DataFrame) -> DataFrame:
    """Add `price_category` and `popularity` based on numeric `price` and `recommendations`."""
    return games.withColumns(
        {
            "price_category": PRICE_TIERS.of("price"),
            "popularity": POPULARITY_TIERS.of("recommendations"),
        }
    )
