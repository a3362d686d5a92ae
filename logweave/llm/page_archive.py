"""A web archive that stores equal pages once.

An archive is a folder with two tables.  ``payloads`` holds the bytes of every distinct
page under their SHA-256 digest.  ``headers`` holds one record per page: the exact WARC and
HTTP headers and the digest.  Joining both gives the original records back.  Reading checks
every stored payload against its digest and fails if they disagree.

Of equal pages of at least ``LEAST_BYTES``, the one with the smallest ``page_id`` is the
response and the others revisit it; shorter ones are all responses.  Null pages are empty.
Records without an address lack that header line, and line breaks in one are escaped.
Repeated rows give repeated records; of rows with one id, none revisits the other.

A page with very many copies is shared out: its payload is read once for every
``COPIES_PER_PIECE`` records, so no task has to join all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.storage import stored

LEAST_BYTES = 100
COPIES_PER_PIECE = 1000
# At most this many digests can each hold more than one in this many records.
HOT_DIGESTS = 1000
LINE_END = "\r\n"


def _digests(pages: DataFrame) -> DataFrame:
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    return pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("bigint").alias("bytes"),
                        F.sha2(payload, 256).alias("digest"))


def _with_copies(records: DataFrame) -> DataFrame:
    """Add ``first_id`` and ``copies`` of each record's digest.

    The few digests with very many records are sent to every task; the others are joined by shuffle.
    """
    groups = stored(records.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")), "page-groups")
    hot = F.broadcast(groups.where(F.col("copies") > groups.agg(F.sum("copies")).first()[0] / HOT_DIGESTS)) if groups.head(1) else groups
    others = records.join(hot.select("digest"), "digest", "left_anti")
    return records.join(hot, "digest").unionByName(others.join(groups, "digest"))


def record_id(page_id: Column) -> Column:
    """The address that names the record of a page."""
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _header(date: str) -> Column:
    """The WARC and HTTP headers of a record with ``page_id``, ``url``, ``bytes``, ``digest`` and ``refers_to``."""
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(LINE_END))

    revisit = F.col("refers_to").isNotNull()
    address = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE_END}Content-Type: text/html; charset=utf-8{LINE_END}"),
                    line("Content-Length", F.col("bytes")), F.lit(LINE_END))
    length = F.length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    return F.concat(
        F.lit(f"WARC/1.1{LINE_END}"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        F.coalesce(line("WARC-Record-ID", record_id(F.col("page_id"))), F.lit("")), line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", address), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", record_id(F.col("refers_to"))),
                                 line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", length), F.lit(LINE_END), http)


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Store ``pages`` (``page_id, url, html``) as an archive under ``path``, with ``date`` as the time of capture."""
    digests = _digests(pages)
    # Copies are removed in every task first, so a page with many copies is sent once for each task.
    digests.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")
    records = _with_copies(stored(digests.drop("payload"), "page-digests"))
    revisits = (F.col("bytes") >= LEAST_BYTES) & (F.col("page_id") > F.col("first_id"))
    pieces = F.ceil(F.col("copies") / COPIES_PER_PIECE)
    records = records.withColumn("refers_to", F.when(revisits, F.col("first_id")))
    records.select("page_id", _header(date).alias("header"), "digest", F.pmod(F.xxhash64("page_id"), pieces).cast("int").alias("piece")).write.parquet(
        f"{path}/headers")


def _field(name: str, pattern: str) -> Column:
    """A header field's value, or null."""
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1), F.lit(""))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``page_id, header, payload, payload_bytes, payload_digest, record_type, refers_to``."""
    headers = spark.read.schema("page_id bigint, header string, digest string, piece int").parquet(f"{path}/headers")
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    checked = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")))
    payloads = payloads.select("digest", "payload", checked.alias("payload_digest"), F.octet_length("payload").cast("bigint").alias("payload_bytes"))
    # A payload goes to each piece of its records; nearly all have a single one.
    last = headers.where("piece > 0").groupBy("digest").agg(F.max("piece").alias("last"))
    pieces = payloads.join(last, "digest", "left").withColumn("piece", F.explode(F.sequence(F.lit(0), F.coalesce("last", F.lit(0)))))
    return headers.join(pieces, ["digest", "piece"]).select(
        "page_id", "header", "payload", "payload_bytes", "payload_digest", _field("WARC-Type", "([a-z]+)").alias("record_type"),
        _field("WARC-Refers-To", "<urn:page:(-?[0-9]+)>").cast("bigint").alias("refers_to"))


def write_warc(records: DataFrame, path: str, compression: str = "none") -> None:
    """Write the records of an archive as plain WARC files, which other tools read."""
    payload = F.when(F.col("record_type") == "response", F.decode("payload", "UTF-8")).otherwise("")
    lines = records.select(F.concat("header", payload).alias("value"))
    lines.write.option("lineSep", LINE_END * 2).option("compression", compression).text(path)
