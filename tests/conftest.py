"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import pytest

from revisit.operators import skew
from revisit.session import build_session
from tests import awkward
from tests.support import data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        # Tables are tiny and every query is new, so the optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time to check that results do not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-table code paths on small inputs: skew handling, shuffle joins and many range partitions."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 30)
    monkeypatch.setattr(skew, "HOT_JOIN_ROWS", 5)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.make_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return an input directory in which all tables are empty except the model tables."""
    model_tables = ("tree_model", "network_layers", "merchant_vectors")
    tables = {
        name: rows if name in model_tables else []
        for name, rows in awkward.make_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)
