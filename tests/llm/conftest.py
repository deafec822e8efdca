from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from wakeline.session import MAX_BROADCAST_ROWS, MIN_HOT_KEY_ROWS


@pytest.fixture(scope="session")
def spread_out(spark: SparkSession) -> SparkSession:
    """Return a session that partitions even small inputs, salts hot keys and never broadcasts."""
    session = spark.newSession()
    session.conf.set(MIN_HOT_KEY_ROWS.key, 8)
    session.conf.set(MAX_BROADCAST_ROWS.key, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 3)
    return session


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
