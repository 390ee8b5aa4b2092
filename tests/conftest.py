import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from plumecast.session import build_session
from plumecast.sources.bodies import with_body
from plumecast.storage import JsonLog
from tests.exports import EdgeCaseExport, write_export


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a large UTC offset, so every test also checks time zone independence."""
    session = build_session(
        "plumecast tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), EdgeCaseExport(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder_per_day(monkeypatch):
    """Force small tables to use the daily partition layout of large tables."""
    monkeypatch.setattr("plumecast.sources.keyed_table.SPARSE_ROWS", 0)


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the block size so that a station with a few hundred rows spans multiple blocks."""
    monkeypatch.setattr("plumecast.operators.blocking.BLOCK_ROWS", 200)


@pytest.fixture
def parsed_ids(monkeypatch):
    """Record the IDs of all payloads passed to a parser after this fixture is set up."""
    payload_ids = []

    def with_body_spy(payloads, schema):
        payload_ids.extend(
            row.payload_id for row in payloads.select("payload_id").collect()
        )
        return with_body(payloads, schema)

    for feed in ("pollution", "weather"):
        monkeypatch.setattr(f"plumecast.sources.{feed}.with_body", with_body_spy)
    return payload_ids


@pytest.fixture
def crash(monkeypatch):
    """Return a function that injects one failure just before or after a table's next commit."""
    original_append = JsonLog.append

    def inject_failure(table_path: str, after_commit: bool = False) -> None:
        def failing_append(log: JsonLog, *args) -> None:
            if log._folder.path != f"{table_path}/commits":
                return original_append(log, *args)
            monkeypatch.setattr(JsonLog, "append", original_append)
            if after_commit:
                original_append(log, *args)
            raise OSError("simulated crash")

        monkeypatch.setattr(JsonLog, "append", failing_append)

    return inject_failure
