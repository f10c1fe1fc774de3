"""Shared fixtures for the Spark session, test datasets and running jobs in the background ahead of their tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from reelwise.session import build_session
from reelwise.sources.schemas import TABLES
from tests import awkward_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the time zone, so test with a large UTC offset.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            # The suite runs thousands of tiny stages, so codegen dominates the runtime.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables.build())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES, []))


@pytest.fixture(scope="module")
def background():
    """Provide a thread pool for running jobs concurrently, since a single small job leaves most cores idle."""
    pool = ThreadPoolExecutor(6)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def setting(spark):
    """Provide a function that overrides Spark config values for the duration of a test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)
