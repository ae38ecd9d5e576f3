"""Shared fixtures: one local Spark session, the test-data folder, an independent SQL engine."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "taxa", "statuses", "territories", "bird_redlists",
    "redlist_patch_aura", "bird_patch_aura", "bird_patch_paca",
    "previous_taxa", "previous_statuses",
)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("statusfold-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="statusfold-ckpt-"))
    yield session


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalize(value):
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(df):
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def sql_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(normalize(v) for v in row) for row in rel.fetchall())
