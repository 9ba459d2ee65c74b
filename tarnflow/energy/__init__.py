"""The power demand feed: its messages, roll-ups, time-series analyses and models."""
