"""Pipeline jobs for both feeds, and data lake maintenance jobs."""
