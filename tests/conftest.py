"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from eventlane.session import get_session

    s = get_session("local[4]", spark_sql_shuffle_partitions="8")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def read_rows(data_dir: str, name: str) -> list[dict]:
    import pyarrow.parquet as pq

    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def as_dicts(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]
