"""Every named query over tables without rows."""

import os

import pytest

from logweave.__main__ import named_queries

TABLES = ["traffic_log", "login_events", "page_visits", "log_lines", "prefix_buckets"]


@pytest.fixture(scope="module")
def empty_tables(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in TABLES:
        spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{table}.parquet")).limit(0).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(named_queries()))
def test_no_rows_give_no_rows(spark, empty_tables, name):
    rows = named_queries()[name](spark, empty_tables).collect()
    # Counters are there without lines, and are zero.
    assert [r["n"] for r in rows] == [0, 0] if name.startswith("record_counters") else rows == []
