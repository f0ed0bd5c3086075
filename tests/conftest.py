import os
import uuid

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from tracklake.plans.warehouse import Layers, Warehouse
from tracklake.session import build_session
from tracklake.sources.inputs import SCHEMAS

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Sample data directory; ``TEST_DATA_SET`` selects the subdirectory of ``TEST_DATA_DIR``."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_SET", "sf0.01")
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


@pytest.fixture
def layers():
    suffix = uuid.uuid4().hex
    return Layers(f"bronze_{suffix}", f"silver_{suffix}", f"gold_{suffix}")


@pytest.fixture
def warehouse(spark, tmp_path, layers):
    return Warehouse(spark, str(tmp_path / "the warehouse"), layers)


@pytest.fixture
def cluster_like(spark):
    """A session with scaled-down size thresholds, so small inputs get cluster-scale plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "64")
    return session


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written or checkpointed during the test."""
    plans = []

    def spy_on(cls, method, get_df):
        original = getattr(cls, method)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().sparkPlan().toString())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method, wrapper)

    spy_on(type(spark.range(0)), "checkpoint", lambda df: df)
    for method in ("parquet", "save", "saveAsTable"):
        spy_on(DataFrameWriter, method, lambda writer: writer._df)
    return plans
