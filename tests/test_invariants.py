"""Results must not depend on how Spark partitions the work."""

import os

import pytest
from pyspark.sql import functions as F

from logweave.plans import queries


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_line_totals_conserve_the_measures(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    records = queries.read_flow_log(spark, base).agg(F.sum("up_flow"), F.sum("down_flow")).first()
    totals = queries.flow_sum_job(spark, base).agg(F.sum("total_flow")).first()[0]
    assert totals == records[0] + records[1]


def test_every_visit_is_either_attributed_or_listed(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    visits = queries.tables.page_visits(spark, base)
    matched = queries.interval_join_broadcast(spark, base).select("ip", "access_time", "url").distinct()
    unattributed = queries.unattributed_visits(spark, base)
    overlap = unattributed.join(matched, ["ip", "access_time", "url"], "left_semi").count()
    attributed = visits.join(matched, ["ip", "access_time", "url"], "left_semi").count()
    assert overlap == 0
    assert attributed + unattributed.count() == visits.count()


def test_approximate_url_counts_stay_within_five_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    exact = {r["url"]: r["session_count"] for r in queries.url_session_count(spark, base).collect()}
    approx = {r["url"]: r["approx_session_count"] for r in queries.url_session_count_approx(spark, base).collect()}
    assert set(approx) == set(exact)
    worst = sorted(((abs(approx[u] - n) / n, u, n, approx[u]) for u, n in exact.items()), reverse=True)[:3]
    assert worst[0][0] <= 0.05, worst
