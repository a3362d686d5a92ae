import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logweave.operators import traffic
from logweave.sinks.reports import write_by_bucket
from logweave.sources import parsers
from tests.conftest import lines_df

# Made-up ragged traffic lines: an empty inner field, trailing tabs, a tie at 40, a value beyond 32 bits.
RAGGED_TRAFFIC_LINES = [
    "1\t13900000001\tmac\thost\t10\t20\t200",
    "2\t13900000001\t5\t5\t200",
    "3\t13800000002\tmac\t\t30\t10\t200",
    "4\t13700000003\tmac\t100\t250\t200\t\t",
    "5\t13600000004\t1\t2\t200",
    "6\t13500000005\t0\t0\t200",
    "7\t15000000006\t3000000000\t1\t200",
]
BUCKETS = [("139", 0, "north"), ("138", 1, "east"), ("137", 2, "south"), ("136", 3, "west"), ("135", 4, "central")]


@pytest.fixture()
def records(spark):
    return parsers.parse_flow_lines(lines_df(spark, RAGGED_TRAFFIC_LINES))


@pytest.fixture()
def prefixes(spark):
    return spark.createDataFrame(BUCKETS, "prefix string, bucket int, region_label string")


def test_ranking_keeps_ties_ordered_by_phone(records):
    got = [tuple(r) for r in traffic.flow_ranking(records, ties="all").collect()]
    assert got == [
        (1, "15000000006", 3000000000, 1, 3000000001),
        (2, "13700000003", 100, 250, 350),
        (3, "13800000002", 30, 10, 40),
        (4, "13900000001", 15, 25, 40),
        (5, "13600000004", 1, 2, 3),
        (6, "13500000005", 0, 0, 0),
    ]


def test_one_phone_per_total_keeps_its_own_figures(records):
    first = {r["total_flow"]: tuple(r)[1:4] for r in traffic.flow_ranking(records, ties="first").collect()}
    last = {r["total_flow"]: tuple(r)[1:4] for r in traffic.flow_ranking(records, ties="last").collect()}
    assert first[40] == ("13800000002", 30, 10)
    assert last[40] == ("13900000001", 15, 25)
    assert len(first) == len(last) == 5


def test_buckets_cover_every_prefix_and_the_default(spark, records, prefixes):
    got = {r["phone"]: r["bucket"] for r in traffic.flow_by_province(records, prefixes).collect()}
    assert got == {"13900000001": 0, "13800000002": 1, "13700000003": 2, "13600000004": 3,
                   "13500000005": 4, "15000000006": 5}
    odd = spark.createDataFrame([("13",), ("+8613900000001",), ("139",), (" 139",)], "phone string")
    tagged = {r["phone"]: r["bucket"] for r in traffic.assign_prefix_bucket(odd, prefixes).collect()}
    assert tagged == {"13": 5, "+8613900000001": 5, "139": 0, " 139": 5}


def test_province_totals_equal_phone_totals(records, prefixes):
    per_bucket = traffic.province_flow_totals(records, prefixes).collect()
    per_phone = traffic.flow_sum(records).agg(F.sum("total_flow")).first()[0]
    assert sum(r["total_flow"] for r in per_bucket) == per_phone
    assert sum(r["phones"] for r in per_bucket) == 6
    assert {r["bucket"]: r["region_label"] for r in per_bucket}[5] is None


def test_write_by_bucket_gives_one_sorted_folder_per_bucket(spark, records, prefixes, scratch):
    out = os.path.join(scratch, "buckets")
    write_by_bucket(traffic.flow_by_province(records, prefixes), out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("bucket="))
    assert folders == [f"bucket={i}" for i in range(6)]
    for folder in folders:
        parts = sorted(f for f in os.listdir(os.path.join(out, folder)) if f.startswith("part-"))
        lines = [line for p in parts for line in open(os.path.join(out, folder, p)).read().splitlines()]
        phones = [line.split("\t")[0] for line in lines]
        assert phones == sorted(phones) and phones
    with pytest.raises(Exception):
        write_by_bucket(traffic.flow_by_province(records, prefixes), out)


def test_sum_overflow_fails_instead_of_wrapping(spark):
    big = spark.createDataFrame([("1", 2**62, 0), ("1", 2**62, 0), ("1", 2**62, 0)],
                                "phone string, up_flow long, down_flow long")
    with pytest.raises(PySparkException):
        traffic.flow_sum(big).collect()


def test_top_records_count_a_resent_record_once(spark):
    rows = [(1, "p", 10, 0), (1, "p", 10, 0), (2, "p", 10, 0), (3, "p", 5, 0), (4, "p", 1, 0), (5, "q", 1, 1)]
    df = spark.createDataFrame(rows, "record_id long, phone string, up_flow long, down_flow long")
    got = sorted(tuple(r) for r in traffic.top_records_per_phone(df, 3).collect())
    assert got == [("p", 1, 1, 10), ("p", 2, 2, 10), ("p", 3, 3, 5), ("q", 1, 5, 2)]


def test_ranked_report_files_follow_position_order(spark, scratch):
    from logweave.plans import jobs

    rows = [f"{i}\t1{i % 97:010d}\tm\t{i % 13}\t{(i * 7) % 101}\t200" for i in range(2000)]
    settings = {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        result = jobs.flow_ranking_job(lines_df(spark, rows), os.path.join(scratch, "ranked"))
        expected_rows = result.result.collect()
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    folder = result.outputs["ranked"]
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    assert len(parts) > 1
    written = [line.split("\t") for p in parts for line in open(os.path.join(folder, p)).read().splitlines()]
    expected = [[r["phone"], str(r["up_flow"]), str(r["down_flow"]), str(r["total_flow"])]
                for r in expected_rows]
    assert written == expected
    totals = [int(x[3]) for x in written]
    assert totals == sorted(totals, reverse=True) and len(set(totals)) == len(totals)


def test_prefix_mapping_as_a_dict_matches_the_table(spark, records, prefixes):
    totals = traffic.flow_sum(records)
    by_table = {r["phone"]: r["bucket"] for r in traffic.assign_prefix_bucket(totals, prefixes).collect()}
    by_dict = {r["phone"]: r["bucket"] for r in traffic.assign_prefix_bucket(totals).collect()}
    assert by_table == by_dict
