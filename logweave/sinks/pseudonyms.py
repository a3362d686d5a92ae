"""Log tables with pseudonyms in place of phones, devices, IPs and user names.

A pseudonym is a keyed digest (HMAC-SHA256) of the value and its kind.  Equal values of
a kind get equal pseudonyms in every table and run with the same key, so records can still
be linked.  Without the key nobody can find or confirm a value by trying all of them.  The
key is sent to the tasks with their code; it stands in no table, file name or query plan.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.tables import load

# Kind of every identifying column.
KINDS = {"phone": "phone", "mac": "mac", "username": "username", "client_ip": "ip", "ip": "ip"}
# Addresses whose part after the first '?' may hold session ids.
ADDRESSES = ("host", "url")
TABLES = ("traffic_log", "login_events", "page_visits")
LEAST_KEY_BYTES = 16


def pseudonym(value: str, kind: str, key: bytes) -> str:
    """128 bits of the keyed digest, as text."""
    return hmac.digest(key, f"{kind}:{value}".encode(), hashlib.sha256).hex()[:32]


def pseudonymize(table: DataFrame, key: bytes) -> DataFrame:
    """All rows of ``table`` with pseudonyms in the columns of ``KINDS`` and addresses cut at their first ``?``; nulls stay."""
    if len(key) < LEAST_KEY_BYTES:
        raise ValueError(f"the key needs at least {LEAST_KEY_BYTES} bytes")
    cut = table.withColumns({c: F.substring_index(c, "?", 1) for c in ADDRESSES if c in table.columns})

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            for name in KINDS.keys() & columns.keys():
                coded = columns[name].dictionary_encode()  # each distinct value is digested once
                names = [pseudonym(v, KINDS[name], key) for v in coded.dictionary.to_pylist()]
                columns[name] = pa.array(names, columns[name].type).take(coded.indices)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return cut.mapInArrow(task, table.schema)


def write_pseudonymized(spark: SparkSession, base: str, out: str, key: bytes) -> None:
    """Write the traffic, login and visit tables of the folder ``base`` with pseudonyms under ``out``."""
    for name in TABLES:
        pseudonymize(load(spark, base, name), key).write.parquet(f"{out.rstrip('/')}/{name}.parquet")
