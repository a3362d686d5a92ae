"""Physical plan shape: pruning, pushdown, partial aggregation, no Python in batch plans."""

import os

import pytest

from logweave.plans import queries
from tests.conftest import plan_text


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_traffic_scan_reads_only_needed_columns(spark, tables_dir):
    text = _formatted(queries.flow_sum(spark, tables_dir))
    assert "ReadSchema: struct<phone:string,up_flow:bigint,down_flow:bigint>" in text
    assert "IsNotNull(phone)" in text


def test_line_folder_filter_reaches_the_scan(spark, tables_dir):
    text = _formatted(queries.read_flow_log(spark, tables_dir))
    assert "StringStartsWith(path,/logs/flow/input/)" in text


def test_totals_aggregate_partially_before_the_shuffle(spark, tables_dir):
    text = _formatted(queries.flow_sum(spark, tables_dir))
    assert "partial_sum" in text


@pytest.mark.parametrize("name", [
    "flow_sum", "flow_ranking", "sessions_by_sequence", "sessions_by_rank", "interval_join_broadcast",
    "interval_join_shuffle", "url_session_count", "url_user_session_count",
    "pairing_disagreement", "unattributed_visits", "token_count",
])
def test_batch_plans_have_no_python_and_no_pair_enumeration(spark, tables_dir, name):
    text = plan_text(getattr(queries, name)(spark, tables_dir))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in text, forbidden


def test_global_ranking_gathers_only_partition_sizes(spark, tables_dir):
    # The only exchange to a single partition may carry the per-partition row counts.
    text = _formatted(queries.flow_ranking(spark, tables_dir))
    blocks = [b for b in text.split("\n\n") if "Arguments: SinglePartition" in b]
    assert blocks
    for block in blocks:
        inputs = [line for line in block.splitlines() if line.startswith("Input")]
        assert inputs and "__rows" in inputs[0] and "phone" not in inputs[0]
