"""Traffic accounting: per-phone totals, rankings and prefix buckets.

Inputs are traffic records ``(phone, up_flow, down_flow, ...)``.  Sums use
Spark's checked arithmetic: an overflow fails the job instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.config import bounded_broadcast
from logweave.functions.ordinals import with_position
from logweave.operators.ranking import top_rows

TIES = ("all", "first", "last")
DEFAULT_BUCKET = 5
# Largest prefix table that is sent whole to every task.
MAX_PREFIX_ROWS = 100_000


def flow_records(traffic_log: DataFrame) -> DataFrame:
    """Records that can be totalled: phone and both measures present."""
    return traffic_log.where(
        F.col("phone").isNotNull() & F.col("up_flow").isNotNull() & F.col("down_flow").isNotNull()
    )


def with_total_flow(df: DataFrame) -> DataFrame:
    """Add ``total_flow = up_flow + down_flow`` (null when either part is null)."""
    return df.withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))


def flow_sum(records: DataFrame) -> DataFrame:
    """``(phone, up_flow, down_flow, total_flow)``, one row per phone.

    Rows with a null phone or measure must be removed first
    (:func:`flow_records`).  The aggregate is combined map-side, so a phone
    holding a large share of all records shuffles one row per task.
    """
    sums = records.groupBy("phone").agg(
        F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow")
    )
    return with_total_flow(sums)


def _one_per_total(totals: DataFrame, ties: str) -> DataFrame:
    """Keep one phone per distinct total: the smallest or greatest, with its own figures."""
    pick = F.min if ties == "first" else F.max
    kept = totals.groupBy("total_flow").agg(pick(F.struct("phone", "up_flow", "down_flow")).alias("k"))
    return kept.select("k.phone", "k.up_flow", "k.down_flow", "total_flow")


def sort_by_total(totals: DataFrame, ties: str = "all", extra_order: list[Column] | None = None) -> DataFrame:
    """Rank totals by ``total_flow`` descending with an exact ``position`` 1..n.

    ``ties='all'`` keeps every phone, tied totals ordered by phone;
    ``'first'``/``'last'`` keep only the smallest/greatest phone of each total,
    always with that phone's own upload and download.
    """
    if ties not in TIES:
        raise ValueError(f"ties must be one of {TIES}, got {ties!r}")
    if ties != "all":
        totals = _one_per_total(totals, ties)
    order = [F.col("total_flow").desc(), F.col("phone").asc(), *(extra_order or [])]
    ranked = with_position(totals, order)
    return ranked.select("position", "phone", "up_flow", "down_flow", "total_flow", *[
        c for c in totals.columns if c not in ("phone", "up_flow", "down_flow", "total_flow")
    ])


def flow_ranking(records: DataFrame, ties: str = "all") -> DataFrame:
    """Total raw records per phone and rank them, as one plan."""
    return sort_by_total(flow_sum(records), ties)


def prefix_of(phone: Column, width: int = 3) -> Column:
    """The first ``width`` characters, or null when the phone is shorter."""
    return F.when(F.length(phone) >= width, F.substring(phone, 1, width))


# Report bucket of each phone prefix; every other phone goes to DEFAULT_BUCKET.
PROVINCE_PREFIXES = {"139": 0, "138": 1, "137": 2, "136": 3, "135": 4}


def assign_prefix_bucket(
    df: DataFrame,
    prefix_buckets: DataFrame | dict[str, int] = PROVINCE_PREFIXES,
    column: str = "phone",
    default: int = DEFAULT_BUCKET,
    width: int = 3,
) -> DataFrame:
    """Add ``bucket``: the bucket of the phone's prefix, else ``default``.

    ``prefix_buckets`` is a table with columns ``(prefix, bucket)``, broadcast
    only after its row count is checked, or a small dict used as a literal map.
    """
    if isinstance(prefix_buckets, dict):
        lookup = F.create_map(*[F.lit(x) for kv in prefix_buckets.items() for x in kv])
        bucket = F.coalesce(F.try_element_at(lookup, prefix_of(F.col(column), width)), F.lit(default))
        return df.withColumn("bucket", bucket.cast("int"))
    mapping = prefix_buckets.select(F.col("prefix").alias("__prefix"), F.col("bucket").alias("__bucket"))
    mapping = bounded_broadcast(mapping, MAX_PREFIX_ROWS)
    keyed = df.withColumn("__prefix", prefix_of(F.col(column), width))
    return (
        keyed.join(mapping, "__prefix", "left")
        .withColumn("bucket", F.coalesce(F.col("__bucket"), F.lit(default)).cast("int"))
        .drop("__prefix", "__bucket")
    )


def flow_by_province(records: DataFrame, prefix_buckets: DataFrame) -> DataFrame:
    """Per-phone totals tagged with their prefix bucket; buckets are not totalled."""
    return assign_prefix_bucket(flow_sum(records), prefix_buckets)


def province_flow_totals(records: DataFrame, prefix_buckets: DataFrame) -> DataFrame:
    """Per bucket: its label, number of distinct phones and summed traffic."""
    per_phone = flow_by_province(records, prefix_buckets)
    per_bucket = per_phone.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("phones"),
        F.sum("up_flow").alias("up_flow"),
        F.sum("down_flow").alias("down_flow"),
    )
    labels = prefix_buckets.groupBy("bucket").agg(F.max("region_label").alias("region_label"))
    labels = bounded_broadcast(labels, MAX_PREFIX_ROWS)
    return with_total_flow(per_bucket.join(labels, "bucket", "left")).select(
        "bucket", "region_label", "phones", "up_flow", "down_flow", "total_flow"
    )


def late_corrections(records: DataFrame) -> DataFrame:
    """Per day and phone with records that arrived after the day's end: the total issued then, and what to add.

    ``records`` are :func:`flow_records` with ``ts`` and ``ingest_ts``.
    """
    late, flow = F.to_date("ingest_ts") > F.to_date("ts"), F.col("up_flow") + F.col("down_flow")
    days = records.groupBy(F.to_date("ts").alias("day"), "phone").agg(
        F.sum(F.when(late, 0).otherwise(flow)).alias("issued_flow"), F.count_if(late).alias("late_records"),
        *[F.sum(F.when(late, F.col(c)).otherwise(0)).alias(f"late_{c}") for c in ("up_flow", "down_flow")])
    corrected = F.col("issued_flow") + F.col("late_up_flow") + F.col("late_down_flow")
    return days.where("late_records > 0").withColumn("corrected_flow", corrected)


CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def region_top_sites(records: DataFrame, prefix_buckets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sites with the most traffic in each prefix bucket, with their distinct phones.

    A site is the host up to its first slash, whatever the case of A to Z.  Sums are
    taken per phone first, so one popular site is spread over many tasks.
    """
    site = F.translate(F.substring_index("host", "/", 1), CAPITALS, SMALL)
    sums = [F.sum(c).alias(c) for c in ("up_flow", "down_flow")]
    per_phone = records.select("phone", site.alias("site"), "up_flow", "down_flow").where("site != ''").groupBy("phone", "site").agg(*sums)
    sites = assign_prefix_bucket(per_phone, prefix_buckets).groupBy("bucket", "site").agg(F.count("*").alias("phones"), *sums)
    top = top_rows(with_total_flow(sites), "bucket", [F.col("total_flow").desc(), "site"], k)
    return top.select("bucket", "position", "site", "phones", "up_flow", "down_flow", "total_flow")


def top_records_per_phone(traffic_log: DataFrame, k: int = 3) -> DataFrame:
    """Per phone, the ``k`` records (distinct ``record_id``) with the largest total.

    Re-sent copies of a record share its id and values, so a dense rank over
    ``(total desc, record_id)`` gives copies the same rank: the limit is
    applied per task before the shuffle, and copies are removed after it.
    """
    from pyspark.sql import Window

    records = with_total_flow(flow_records(traffic_log)).select("phone", "record_id", "total_flow")
    w = Window.partitionBy("phone").orderBy(F.col("total_flow").desc(), F.col("record_id").asc())
    top = records.withColumn("__rank", F.dense_rank().over(w)).where(F.col("__rank") <= k)
    return top.dropDuplicates(["phone", "record_id"]).select(
        "phone", F.col("__rank").cast("int").alias("position"), "record_id", "total_flow"
    )
