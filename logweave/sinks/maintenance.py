"""File maintenance: recompressing and compacting log folders.

Both jobs keep every line exactly once.  Compaction changes line order across
files, so it must not run ahead of a job that pairs events in file order.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave import files
from logweave.sources.lines import read_text_lines

CODECS = {"gzip": ".gz", "bzip2": ".bz2", "deflate": ".deflate"}
# Files that are given their names at the same time.
MOVES = 16


def _name_under(path: Column, root: str) -> Column:
    """What follows ``root`` in a path or file address."""
    plain = F.regexp_replace(path, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.substring(plain, F.lit(len(root.rstrip("/")) + 1), F.length(plain))


def recompress_logs(lines: DataFrame, dst: str, codec: str = "gzip", mode: str = "errorifexists", root: str = "") -> None:
    """Write every source file of ``lines`` ``(path, line_no, line)`` as one compressed file under ``dst``.

    A file keeps its path below ``root``, with the codec suffix added: ``/logs/a.txt``
    becomes ``dst/logs/a.txt.gz``.  One task writes one file, line by line, so memory
    stays bounded; the files are spread over all tasks.  They get their names at the
    end, when all of them are complete.
    """
    if codec not in CODECS:
        raise ValueError(f"codec must be one of {sorted(CODECS)}, got {codec!r}")
    spark, dst = lines.sparkSession, dst.rstrip("/")
    named = lines.select(_name_under(F.col("path"), root).alias("source"), "line_no", "line")
    # Sorted by the column that the writer splits by, so it does not sort again and mix up the lines.
    whole = named.repartition("source").sortWithinPartitions("source", "line_no")
    whole.drop("line_no").write.mode(mode).option("compression", codec).partitionBy("source").text(dst)

    def give_name(folder: str) -> None:
        (part,) = (name for name in files.children(spark, f"{dst}/{folder}") if name.startswith("part-"))
        name = unquote(folder[len("source="):]).lstrip("/")
        files.move_out(spark, f"{dst}/{folder}/{part}", f"{dst}/{name}{CODECS[codec]}")

    with ThreadPoolExecutor(MOVES) as pool:
        list(pool.map(give_name, [name for name in files.children(spark, dst) if name.startswith("source=")]))


def read_recompressed(spark: SparkSession, root: str) -> DataFrame:
    """``(path, line_no, line)`` of the files written by :func:`recompress_logs`, under their names before."""
    lines = read_text_lines(spark, root)
    address = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    suffixes = "|".join(suffix[1:] for suffix in CODECS.values())
    name = F.regexp_replace(_name_under(address, files.path_of(spark, root)), f"[.]({suffixes})$", "")
    return lines.select(name.alias("path"), "line_no", "line")


def compact_logs(lines: DataFrame, dst: str, num_files: int = 2, mode: str = "errorifexists") -> None:
    """Rewrite ``lines`` (any frame with a ``line`` column) as at most ``num_files`` files."""
    if num_files < 1:
        raise ValueError("num_files must be at least 1")
    lines.select("line").repartition(num_files).write.mode(mode).text(dst)


def recompress_folder(
    spark: SparkSession, src: str, dst: str, codec: str = "gzip", mode: str = "errorifexists"
) -> None:
    """Recompress every text file under ``src`` (any codec, by suffix) into ``dst``."""
    recompress_logs(read_text_lines(spark, src), dst, codec, mode, files.path_of(spark, src))


def compact_folder(spark: SparkSession, src: str, dst: str, num_files: int = 2, mode: str = "errorifexists") -> None:
    """Merge the files under ``src`` into at most ``num_files`` files under ``dst``."""
    compact_logs(spark.read.option("recursiveFileLookup", "true").text(src).withColumnRenamed("value", "line"),
                 dst, num_files, mode)
