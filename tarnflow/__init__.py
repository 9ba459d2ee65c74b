"""A Spark data lake for two feeds: power demand readings and a game catalogue.

Input files are published as keyed messages and ingested into a partitioned raw zone, which is
then catalogued, aggregated and analysed.
"""

__version__ = "0.1.0"
