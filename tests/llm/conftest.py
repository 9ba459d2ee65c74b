import pytest

from tarnflow.llm.frames import BROADCAST_THRESHOLD_KEY


@pytest.fixture(scope="session")
def shuffling(spark):
    """Return a session with broadcast joins disabled to simulate a large corpus."""
    session = spark.newSession()
    for config_key in (BROADCAST_THRESHOLD_KEY, "spark.sql.autoBroadcastJoinThreshold"):
        session.conf.set(config_key, "-1")
    return session
