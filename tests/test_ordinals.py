import random

from pyspark.sql import functions as F

from logweave.functions.ordinals import neighbours, ranked, with_position


def test_position_matches_a_brute_force_sort(spark):
    rng = random.Random(7)
    rows = [(f"p{i:04d}", rng.randint(0, 50)) for i in range(997)]
    df = spark.createDataFrame(rows, "phone string, total long").repartition(13)
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked_df = with_position(df, [F.col("total").desc(), F.col("phone")])
        got = [tuple(r) for r in ranked_df.collect()]
        assert ranked_df.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == [(i + 1, *r) for i, r in enumerate(want)]


def test_ranked_numbers_rows_across_chunks(spark):
    rows = [("u", "a", t) for t in [5, 1, 9, 3, 7, 2]] + [("v", "a", t) for t in [4, 8]]
    df = spark.createDataFrame(rows, "g string, h string, t long")
    out = ranked(df, ["g", "h"], "t", F.floor(F.col("t") / 3), "rank").collect()
    got = sorted((r["g"], r["t"], r["rank"]) for r in out)
    want = sorted([("u", t, i + 1) for i, t in enumerate(sorted([5, 1, 9, 3, 7, 2]))]
                  + [("v", 4, 1), ("v", 8, 2)])
    assert got == want


def test_neighbours_are_stitched_across_chunk_boundaries(spark):
    rows = [("u", f, n, f * 10 + n) for f in (1, 2, 3) for n in range(1, 6)] + [("w", 1, 1, 0)]
    df = spark.createDataFrame(rows, "g string, f long, n long, v long")
    out = neighbours(df, ["g"], ["f", "n"], F.struct("f", F.floor(F.col("n") / 2)), F.col("v"),
                     prev_name="prev", next_name="next").collect()
    by_key = {(r["g"], r["f"], r["n"]): (r["prev"], r["next"]) for r in out}
    seq = [f * 10 + n for f in (1, 2, 3) for n in range(1, 6)]
    for i, v in enumerate(seq):
        f, n = divmod(v, 10)
        want = (seq[i - 1] if i else None, seq[i + 1] if i + 1 < len(seq) else None)
        assert by_key[("u", f, n)] == want
    assert by_key[("w", 1, 1)] == (None, None)
