import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from regilink.sources import scratch
from tests import samples

# The suite runs thousands of tiny jobs, so query planning and compilation dominate its runtime.
TEST_SPARK_CONFIG = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=TEST_SPARK_CONFIG)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Root directory of the generated tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated(data_dir) -> str:
    """Directory of generated tables with a few thousand establishments."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def handmade(tmp_path_factory) -> str:
    """Directory of small tables whose expected results are computed by hand."""
    return samples.write_tables(
        tmp_path_factory.mktemp("handmade"), samples.HANDWRITTEN_TABLES
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Directory of small tables with nulls, duplicates and edge-case values."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Directory in which every table is empty."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["generated", "awkward"])
def folder(request) -> str:
    """Parametrize a test over the generated and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def scratch_writes(monkeypatch):
    """Capture the DataFrames written to scratch tables during a test."""
    written_dfs = []
    original_sink = scratch.parquet_sink

    def spy_sink(df, path):
        written_dfs.append(df)
        return original_sink(df, path)

    monkeypatch.setattr(scratch, "parquet_sink", spy_sink)
    return written_dfs
