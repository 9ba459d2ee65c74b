"""Game catalog feed: message processing, rollups, market analytics and models."""
