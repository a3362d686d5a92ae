"""Ranked search, vector clustering and the page archive against direct calculations, on small tables with odd rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from logweave.llm import lexical_search, page_archive, vector_clusters

DOCS = "doc_id bigint, text string, n int, terms string"


def terms_of(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def best_by_scoring_all(docs, items, k):
    """Every document scored for every query."""
    counted = [(i, Counter(terms_of(text))) for i, text in docs]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 25 + 75 * c.total() * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms_of(text) if c[t])
            if score > 0:
                scores.append((-score, i))
        found += [(item, place + 1, i, -s) for place, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(found)


def test_search_finds_what_scoring_all_documents_finds(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF", 4)  # many branches, though there are few documents
    pick = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Äh", "日本", "x-Y", "don't"]
    docs = [(i, " ".join(pick.choices(words, [1 / (k + 1) for k in range(64)], k=pick.randint(1, 40)))) for i in range(400)]
    docs += [(1000 + i, "w1 W2 w3 w50") for i in range(300)] + [(2000, None), (2001, ""), (2002, "?!"), (2003, "w7 " * 5000)]
    items = [(i, docs[i * 7][1]) for i in range(20)] + [(50, "w1 w2 w3 w3"), (51, None), (52, "unknown"), (53, "W7"), (53, "w9 日本")]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], DOCS).repartition(5)
    found = lexical_search.search(frame, spark.createDataFrame(items, "item_id bigint, text string"), 7)
    assert sorted(map(tuple, found.collect())) == best_by_scoring_all(docs, items, 7)


def test_search_in_blocks_and_without_rows(spark):
    docs = spark.createDataFrame([(1, "red fish", 0, ""), (2, "blue fish", 0, ""), (3, "a b c", 0, "")], DOCS)
    items = spark.createDataFrame([(1, "red"), (2, "blue")], "item_id bigint, text string")
    assert [b.ids for b in lexical_search.query_blocks(items.coalesce(1), size=2)] == [[1], [2]]
    assert lexical_search.search(docs.limit(0), items).count() == 0 and lexical_search.search(docs, items.limit(0)).count() == 0


def nearest_by_measuring_all(vectors, k, rounds):
    ids = sorted(vectors)
    x = np.array([[math.floor(64 * v) for v in vectors[i]] for i in ids])
    first = sorted(range(len(ids)), key=lambda j: hashlib.sha256(f"1:{ids[j]}".encode()).hexdigest())[:k]
    centroids = x[first].copy()
    for step in range(rounds + 1):
        apart = ((x[:, None] - centroids[None]) ** 2).sum(2)
        own = apart.argmin(1)
        if step < rounds:
            for c in set(own.tolist()):
                centroids[c] = x[own == c].sum(0) // (own == c).sum()
    return {i: (int(c), int(apart[j, c])) for j, (i, c) in enumerate(zip(ids, own))}, centroids


@pytest.mark.parametrize("n", [0, 3, 700])
def test_clusters_equal_those_of_measuring_all_distances(spark, n):
    draw = np.random.default_rng(n)
    centres = draw.normal(size=(5, 8))
    vectors = {i: (centres[i % 5] + draw.normal(size=8) * 0.4).astype(np.float32).tolist() for i in range(n)}
    vectors |= {10_000 + i: vectors[0] for i in range(50) if n}  # repeated vectors
    odd = [(-1, None), (-2, [1.0] * 7), (-3, [float("nan")] * 8), (-4, [None] * 8), (-5, [float("inf")] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<float>").repartition(3)
    found, centroids = vector_clusters.cluster_vectors(table, k=6, rounds=5, size=8)
    rows = vector_clusters.with_inertia(found, centroids).collect()
    expected, expected_centroids = nearest_by_measuring_all(vectors, 6, 5) if n else ({}, np.zeros((0, 8)))
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in rows} == expected and len(rows) == len(vectors)
    assert centroids.tolist() == expected_centroids.tolist()
    assert {r["inertia"] for r in rows} == ({sum(d for _, d in expected.values())} if n else set())


def test_bounds_spare_most_distances():
    draw = np.random.default_rng(1)
    x = draw.integers(-3, 4, (900, 8)) + np.repeat(np.arange(0, 900, 100), 100)[:, None]
    history = np.stack([x[50::100], x[50::100] + 1, x[50::100] + 2])
    squared = ((x[:, None] - history[0][None]) ** 2).sum(2)
    measured = np.zeros_like(squared)
    own = vector_clusters.reassign(x, squared.argmin(1), squared, measured, history)
    assert own.tolist() == ((x[:, None] - history[-1][None]) ** 2).sum(2).argmin(1).tolist()
    assert (measured > 0).mean() < 0.05


PAGES = "page_id bigint, url string, html string, digest string"


def test_archive_gives_every_page_back(spark, scratch, monkeypatch):
    monkeypatch.setattr(page_archive, "COPIES_PER_PIECE", 10)
    long, short = "<p>Ärger</p>\r\n\r\n" * 20, "<p>ok</p>"
    pages = [(i, f"http://a/{i}", long, "x") for i in range(5, 90)] + [(i, None, short, "x") for i in range(100, 140)]
    pages += [(1, "http://a/\r\nWARC-Type: none", None, "x"), (2, "", "", "x"), (3, "http://b", long + "!", "x"), (4, "http://b", long + "!", "x")]
    path = os.path.join(scratch, "archive")
    page_archive.write_archive(spark.createDataFrame(pages, PAGES).repartition(3), path)
    assert spark.read.parquet(f"{path}/payloads").count() == 4
    records = page_archive.read_archive(spark, path)
    rows = {r["page_id"]: r for r in records.collect()}
    assert {i: bytes(r["payload"]).decode() for i, r in rows.items()} == {i: html or "" for i, _, html, _ in pages}
    assert all(r["payload_digest"] == hashlib.sha256(r["payload"]).hexdigest() and r["payload_bytes"] == len(r["payload"]) for r in rows.values())
    assert {i: r["refers_to"] for i, r in rows.items() if r["record_type"] == "revisit"} == {4: 3} | {i: 5 for i in range(6, 90)}

    page_archive.write_warc(records.coalesce(1), os.path.join(scratch, "warc"))
    (name,) = (n for n in os.listdir(os.path.join(scratch, "warc")) if n.startswith("part-"))
    with open(os.path.join(scratch, "warc", name), "rb") as file:
        data = file.read()
    at, blocks = 0, {}
    while at < len(data):  # as other tools read it: headers to the blank line, then as many bytes as they say
        header, _, rest = data[at:].partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        blocks[int(fields["WARC-Record-ID"].strip("<>").split(":")[-1])] = rest[:size].partition(b"\r\n\r\n")[2].decode()
        assert rest[size:size + 4] == b"\r\n\r\n"
        at += len(header) + 8 + size
    assert blocks == {i: "" if rows[i]["record_type"] == "revisit" else html or "" for i, _, html, _ in pages}


def test_a_damaged_payload_is_noticed(spark, scratch):
    path = os.path.join(scratch, "archive")
    page_archive.write_archive(spark.createDataFrame([(1, "u", "a page", "x")], PAGES), path)
    damaged = spark.read.parquet(f"{path}/payloads").selectExpr("digest", "encode('b page', 'UTF-8') AS payload")
    damaged.write.parquet(os.path.join(scratch, "other", "payloads"))
    spark.read.parquet(f"{path}/headers").write.parquet(os.path.join(scratch, "other", "headers"))
    with pytest.raises(Exception, match="damaged payload"):
        page_archive.read_archive(spark, os.path.join(scratch, "other")).collect()


def test_an_archive_without_pages_has_no_records(spark, scratch):
    page_archive.write_archive(spark.createDataFrame([], PAGES), os.path.join(scratch, "archive"))
    assert page_archive.read_archive(spark, os.path.join(scratch, "archive")).count() == 0
