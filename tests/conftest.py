import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from logweave.config import checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("logweave-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="logweave-test-")


def lines_df(spark, rows, path="/logs/test/input.log"):
    """A (path, line_no, line) frame from a list of lines, or of (path, line) pairs."""
    data = []
    counters = {}
    for row in rows:
        p, line = row if isinstance(row, tuple) else (path, row)
        counters[p] = counters.get(p, 0) + 1
        data.append((p, counters[p], line))
    return spark.createDataFrame(data, "path string, line_no bigint, line string")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def rows_shuffled(df):
    """Collect ``df``; its rows, and how many rows its plan sent through shuffles."""
    rows, moved, left = df.collect(), 0, [df._jdf.queryExecution().executedPlan()]
    while left:
        plan = left.pop()
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            left.append(plan.executedPlan())
        elif name.endswith("QueryStageExec"):
            left.append(plan.plan())
        else:
            written = plan.metrics().get("shuffleRecordsWritten")
            moved += written.get().value() if written.isDefined() else 0
            left += [plan.children().apply(i) for i in range(plan.children().size())]
    return rows, moved
