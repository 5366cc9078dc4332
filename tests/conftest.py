import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from reelmill import workspace
from reelmill.operators import overlap, skew
from reelmill.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={tmp_dir}"
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Directory of generated tables that are large enough for model evaluation."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the generated tables in sf0.01/",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small tables containing edge-case rows."""
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.build_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Force the large-table code paths on small data: disable broadcasts, salt joins and tile groups.

    Also sets a session time zone far from UTC, which must not affect results.
    """
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Apia",
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "HOT_ROWS", 3)
        patch.setattr(skew, "SALTS", 4)
        patch.setattr(overlap, "LARGE_GROUP", 4)
        yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def broadcast_bytes(request, spark):
    """Set the auto-broadcast join threshold to the fixture parameter for the duration of a test."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, request.param)
    yield
    spark.conf.set(conf_key, original_value)


@pytest.fixture
def stored_steps(monkeypatch) -> list[SimpleNamespace]:
    """Record the column ``types`` and ``n_rows`` of every intermediate table materialized during a test."""
    steps, original_save = [], workspace.save

    def spy_save(rows, path):
        saved_df = original_save(rows, path)
        steps.append(SimpleNamespace(types=dict(rows.dtypes), n_rows=saved_df.count()))
        return saved_df

    monkeypatch.setattr(workspace, "save", spy_save)
    return steps
