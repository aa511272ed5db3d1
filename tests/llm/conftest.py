from pathlib import Path

import pytest

from spokehouse.llm.blocks import BLOCK_BYTES_SETTING


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session with a small block size, so even small corpora span multiple blocks."""
    session = spark.newSession()
    session.conf.set(BLOCK_BYTES_SETTING, "4000")
    return session


@pytest.fixture(scope="session")
def large_sample(sample):
    return str(Path(sample).with_name("sf0.1"))
