"""Named queries over documents against direct calculations, on small tables with odd rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from logweave.llm import queries
from logweave.llm.storage import stored
from logweave.sources.tables import load

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECRETS = [  # kind, pattern, group that is measured, least length
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]


def fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """The folder of made-up tables, and the rows of ``documents`` as ``{doc_id: (text, source)}``."""
    pick = random.Random(2)
    words = ["".join(pick.choices(["ka", "lo", "Mi", "ru", "é"], k=pick.randint(1, 4))) for _ in range(60)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(120)]
    # Made-up credentials.
    texts += [None, "", " \n", "a b c", "ab  c", "abc", "PassWord = 'abcdef' token:abc", f"AKIA{'Z9' * 8} {'0af' * 8}", f"secret={'ab' * 12}", "la " * 400]
    texts += texts[:20]
    docs = {i: (text, (None, "web", "books", "news", "web")[i % 5] if i else "tiny") for i, text in enumerate(texts)}
    folder = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, text, "en", source, len(text or "")) for i, (text, source) in docs.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(i, i % 2, 0) for i in range(0, 120, 2)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder, docs


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_exact_duplicates(spark, tables):
    folder, docs = tables
    groups = defaultdict(list)
    for i, (text, _) in docs.items():
        groups["".join(WORD.findall(text or ""))].append((-len(text or ""), i))
    expected = {i: (min(rows)[1], len(rows), min(rows)[1] == i, hashlib.sha256(bare.encode()).hexdigest()) for bare, rows in groups.items() for _, i in rows}
    found = by_id(queries.exact_duplicates(spark, folder))
    assert {i: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for i, r in found.items()} == expected


def test_secret_spans(spark, tables):
    folder, docs = tables
    found = by_id(queries.secret_spans(spark, folder))
    assert found.keys() == docs.keys()
    for i, (text, _) in docs.items():
        spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, pattern, group, least) in enumerate(SECRETS)
                 for m in pattern.finditer(text or "") if len(m[group]) >= least]
        times, listed = Counter(k for _, k, _ in spans), [s for *_, s in sorted(spans)]
        assert (found[i]["n_assign"], found[i]["n_access"], found[i]["n_hex"]) == (times[0], times[1], times[2])
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(found[i]["spans"].split(","))


def test_source_mix(spark, tables):
    folder, docs = tables
    sizes = Counter()
    for text, source in docs.values():
        sizes[source] += len(WORD.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {source: (5, 2, 1)[k % 3] for k, source in enumerate(order)}
    total, full = 1.5 * sum(sizes.values()), set()
    while True:
        left, shares = total - sum(2 * sizes[s] for s in full), sum(weights[s] for s in order if s not in full)
        targets = {s: 2 * sizes[s] if s in full else left * weights[s] / shares for s in order}
        above = {s for s in order if targets[s] > 2 * sizes[s]}
        if not above:
            break
        full |= above
    found, taken = by_id(queries.source_mix(spark, folder)), Counter()
    for i, (text, source) in docs.items():
        row, size = found[i], len(WORD.findall(text or ""))
        assert (row["size"], row["source_size"]) == (size, sizes[source]) and row["target"] == pytest.approx(targets[source])
        assert 0 <= row["taken"] <= 2 * size
        taken[source] += row["taken"]
    assert full and all(abs(taken[s] - targets[s]) <= 1 for s in order)


def test_language_model_base_scores(spark, tables):
    folder, docs = tables
    tokens = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None] for i, (text, _) in docs.items()}
    counts = Counter(t for i, ts in tokens.items() if fold(i) != 1 for t in ts)
    total = sum(counts.values())
    found = by_id(queries.language_model_scores(spark, folder))
    for i, ts in tokens.items():
        row, base = found[i], sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in ts)
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (fold(i) == 1, len(ts), sum(counts[t] > 0 for t in ts), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0


def test_quality_and_toxicity_columns(spark, tables):
    folder, docs = tables
    verdicts = by_id(queries.quality_verdicts(spark, folder))
    for i, (text, _) in docs.items():
        row, words = verdicts[i], WORD.findall(text or "")
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
        assert row["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row["kept"] and row["base_failed"])
    for query, least in ((queries.quality_scores, 0.3), (queries.toxicity_scores, 0.5)):
        scores = by_id(query(spark, folder))
        assert scores.keys() == docs.keys()
        assert all(0 <= r["score"] <= 1 and r["held_out"] == (fold(i) == 0) and r["predicted"] == (r["score"] >= least) for i, r in scores.items())


def test_pipeline_stages_take_effect(spark, tables):
    folder, docs = tables
    before, kept = load(spark, folder, "documents"), {}
    columns = before.columns
    for name, stage in corpus_pipeline.STAGES:
        after = stored(stage(spark, before, folder), "stage")
        kept[name] = Counter(r["doc_id"] for r in after.select("doc_id").collect())
        assert name == "token ids" or after.columns == columns
        before = after
    good = {i for i, r in by_id(queries.quality_verdicts(spark, folder)).items() if r["kept"]}
    assert set(kept["quality rules"]) == good and good
    bare = {i: "".join(WORD.findall(docs[i][0])) for i in good}
    distinct = kept["exact duplicates"]
    assert sorted(bare[i] for i in distinct) == sorted(set(bare.values())) and len(distinct) < len(good)
    assert set(kept["near duplicates"]) <= set(distinct) and max(kept["near duplicates"].values()) == 1
    assert set(kept["source mix"]) <= set(kept["near duplicates"]) and max(kept["source mix"].values()) == 2
    assert kept["token ids"] == kept["source mix"]
    for row in before.select("doc_id", "text", "n_tokens", "ids").collect():
        assert row["n_tokens"] == len(row["ids"]) and row["text"].split() == docs[row["doc_id"]][0].split()
