"""Text preparation operators on small tables with nulls, empty texts, ties and clashing column names."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logweave.llm import (class_model, components, exact_dedup, fuse_filter, lexicon, mixing, near_dedup, pieces, quality_rules,
                          quality_trees, secrets, token_files, toxicity, wavelet)
from logweave.llm.statistics import document_statistics, measure, measured_documents

COLUMNS = "doc_id bigint, text string, lang string, source string, n_words bigint"
ODD_TEXTS = [None, "", " \n\t", "a", "one two three four", "Äh  wie\n\nBitte?", "x" * 5000, "la " * 3000, "日本 語　ok", "a\na\na"]


def docs_of(spark, texts, source="s"):
    """Documents with a column that shares its name with a statistic."""
    return spark.createDataFrame([(i, t, "en", source, -i) for i, t in enumerate(texts)], COLUMNS)


def made_up_words(seed, n, stems=("ka", "lo", "mi", "ru", "te", "so")):
    pick = random.Random(seed)
    return ["".join(pick.choices(stems, k=pick.randint(1, 4))) for _ in range(n)]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_statistics_match_a_direct_count():
    texts = [*ODD_TEXTS, "a b c d e f a b c d e g", "#x $y | <z>"]
    found = measure(pa.array(texts))
    for i, text in enumerate(texts):
        words = words_of(text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        covered = {j for k, w in enumerate(windows) if times[w] > 1 for j in range(k, k + 5)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(int(found[c][i]) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected


def test_trees_learn_a_threshold_and_cope_with_one_label():
    x = np.random.default_rng(1).random((2000, 3))
    y = ((x[:, 0] > 0.5) & (x[:, 2] < 0.7)).astype(int)
    model = quality_trees.fit_trees(x[:1500], y[:1500])
    assert ((quality_trees.score(model, x[1500:]) >= 0.5) == y[1500:]).mean() > 0.97
    assert quality_trees.score(quality_trees.fit_trees(x, np.ones(2000, int)), x[:2]).min() > 0.99
    assert quality_trees.score(quality_trees.fit_trees(x[:0], y[:0]), x[:1])[0] == 0.5


def test_rules_reject_marked_texts_and_keep_all_columns(spark):
    texts = [" ".join(made_up_words(i, 60)) + (" ###" * 20 if i % 4 == 0 else "") for i in range(120)] + ODD_TEXTS
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(120)] + [(5, None), (None, 1)], "doc_id bigint, quality int")
    rules = quality_rules.fit_rules(document_statistics(docs), labels)
    kept = quality_rules.judge(measured_documents(docs), rules).where("kept").select("row.*")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect() if r["doc_id"] < 120} == {i for i in range(120) if i % 4}
    assert quality_rules.fit_rules(document_statistics(docs.limit(0)), labels) == []


def test_fuse_filter_holds_its_keys():
    for n in (0, 1, 2, 500, 20_000):
        keys = np.random.default_rng(n).integers(0, 1 << 62, n).astype(np.uint64)
        made = fuse_filter.build(keys)
        others = np.random.default_rng(99).integers(0, 1 << 62, 20_000).astype(np.uint64)
        assert made.holds(keys).all() and made.holds(others).mean() < 0.01


def test_exact_duplicates_keep_the_longest_then_smallest_id(spark, scratch):
    docs = docs_of(spark, ["a b", "ab", "a  b", "a\n b", None, "", " ", "c"] + ["hot text"] * 300)
    rows = {r["doc_id"]: r for r in exact_dedup.find_duplicates(docs, os.path.join(scratch, "one")).collect()}
    assert len(rows) == 308
    assert [rows[i]["keep_id"] for i in range(9)] == [2, 2, 2, 2, 6, 6, 6, 7, 8]
    assert rows[20]["group_size"] == 300 and rows[0]["text_sha256"] == hashlib.sha256(b"ab").hexdigest()
    left = exact_dedup.drop_duplicates(docs.unionByName(docs), os.path.join(scratch, "two"))
    assert left.columns == docs.columns and sorted(r["doc_id"] for r in left.collect()) == [2, 6, 7, 8]
    assert exact_dedup.drop_duplicates(docs.limit(0), os.path.join(scratch, "three")).count() == 0


def _components(texts, similarity=0.75):
    sets = []
    for text in texts:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(1, len(words))))})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= similarity * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [len(s) for s in sets], group


def test_near_duplicates_match_brute_force(spark):
    texts = list(ODD_TEXTS) + ["one TWO three four"]
    for k in range(25):
        base = made_up_words(k, 90)
        texts.append(" ".join(base))
        for change in (1, 2, 4, 8):
            copy = list(base)
            for at in range(change):
                copy[(13 * at + 7 * k) % 90] = f"new{k}{change}{at}"
            texts.append(" ".join(copy))
    texts += ["many equal copies of this one text"] * 200
    found = sorted(map(tuple, near_dedup.group_documents(docs_of(spark, texts)).select("doc_id", "n_shingles", "component_id").collect()))
    sizes, groups = _components(texts)
    assert found == [(i, sizes[i], groups[i]) for i in range(len(texts))]
    docs = docs_of(spark, texts)
    kept = near_dedup.drop_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups))
    assert near_dedup.group_documents(docs.limit(0)).count() == 0


def test_edited_copies_join_through_their_original(spark, monkeypatch):
    # Made-up texts: each copy is close to the original, hardly any two copies are close to each other.
    base, pick = made_up_words(3, 300, stems=[f"w{k}" for k in range(90)]), random.Random(6)
    texts = [" ".join(base)]
    for k in range(400):
        copy = list(base)
        for at in range(7):
            copy[pick.randrange(at * 42, at * 42 + 38)] = f"new{k}x{at}"
        texts.append(" ".join(copy))
    for block in (near_dedup.BLOCK, 1 << 16):
        monkeypatch.setattr(near_dedup, "BLOCK", block)
        found = near_dedup.group_documents(docs_of(spark, texts))
        assert {r["component_id"] for r in found.select("component_id").distinct().collect()} == {0}


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 600).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).repartition(7)
    found = components.connected_components(edges).collect()
    assert sorted((r["node"], r["component"]) for r in found) == [(i, 1) for i in range(1, 601)]


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 50)), "en", None if i % 10 == 9 else "big" if i % 3 else "small", 0) for i in range(900)]
    docs = spark.createDataFrame([*rows, (1000, None, "en", "big", 0), (1001, "", "en", "empty", 0)], COLUMNS)
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    result = mixing.taken_words(sizes, mixing.plan_mix(sizes)).toPandas()
    assert (result["taken"] <= 2 * result["size"]).all() and len(result) == 902
    by_source = result.groupby(result["source"].fillna("null")).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by_source["target"] - by_source["taken"]).max() <= 1
    assert by_source["target"].sum() == pytest.approx(1.5 * by_source["size"].sum())
    again = mixing.taken_words(sizes.repartition(5), mixing.plan_mix(sizes.repartition(5))).toPandas()
    assert dict(zip(result["doc_id"], result["taken"], strict=True)) == dict(zip(again["doc_id"], again["taken"], strict=True))
    assert mixing.mix_documents(docs).columns == docs.columns and mixing.mix_documents(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def strange_texts():
    parts = ["a", " ", "  ", "\n", "the", "▁", "é", "日本", "aaaa", "<s>", "\t", "𝒳", "\x00", "in", " t", "it's", "<|endoftext|>", ".", "　"]
    pick = random.Random(4)
    return ODD_TEXTS + [" " * 300, *("".join(pick.choices(parts, k=pick.randint(1, 30))) for _ in range(3000))]


def test_pieces_equal_the_library(spark, strange_texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    for row in pieces.round_trip(docs_of(spark, strange_texts), pieces.PieceModel.load(path)).collect():
        expected = library.encode(strange_texts[row["doc_id"]] or "") + [2]
        assert row["ids"] == expected and row["decoded"] == library.decode(expected)


def test_token_files_equal_the_library(spark, scratch, strange_texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, folder = Tokenizer.from_file(path), os.path.join(scratch, "tokens")
    token_files.write_tokens(docs_of(spark, strange_texts).repartition(3), folder, path, end_id=2, shard_tokens=5000)
    start, times = 0, Counter()
    rows = token_files.read_tokens(spark, folder).orderBy("doc_id").collect()
    assert len(rows) == len(strange_texts)
    for row in rows:
        ids = library.encode(strange_texts[row["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(row["ids"]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
        times[row["doc_id"]] = ids.count(50256)
    found = {r["doc_id"]: r["occurrences"] for r in token_files.find_token(spark, folder, 50256).collect()}
    assert found == {k: v for k, v in times.items() if v}


def test_wavelet_answers_match_the_sequence():
    tokens = np.random.default_rng(3).zipf(1.3, 5000) % 700
    made = wavelet.unpack(5000, **wavelet.pack(wavelet.build(tokens)))
    assert (made.tokens() == tokens).all() and (made.access(np.arange(5000)) == tokens).all()
    for token in (1, int(tokens[-1]), 699, 70_000):
        assert made.count(token) == (tokens == token).sum() and (made.locate(token) == np.flatnonzero(tokens == token)).all()


def test_lexicon_accepts_one_mistake():
    trie = lexicon.build_trie(["rascal", "oaf"], ["scoun"])
    words = ["rascal", "rascl", "rrascal", "rasckl", "raskkl", "oaf", "oak", "scoundrel", "scorn", "", "rascals" * 5]
    assert lexicon.match(trie, pa.array(words)).tolist() == [0, 1, 1, 1, 9, 0, 9, 0, 9, 9, 9]


def test_lexicon_accepts_swaps_short_and_long_terms():
    long = "rascalscoundrelrascal"
    trie = lexicon.build_trie(["idiot", "scum", "oaf", long], [])
    words = ["idoit", "diiot", "idito", "idtoi", "scvm", "scmu", "scumm", "scm", "ofa", long, long[1:], long[:9] + "x" + long[9:],
             long[:-2] + "la", "x" + long[1:-1] + "x", long * 2]
    assert lexicon.match(trie, pa.array(words)).tolist() == [1, 1, 1, 9, 1, 1, 9, 9, 9, 0, 1, 1, 1, 9, 9]


def test_toxicity_tells_quotation_from_abuse(spark):
    # Made-up insults in made-up prose.
    def text(i):
        words = made_up_words(i, 80)
        if i % 3 == 0:
            words[10 + i % 40] = ("rascal", "scoundrel")[i % 2]
        return " ".join(words)

    docs = docs_of(spark, [text(i) for i in range(200)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    known = toxicity.evidence(docs, labels)
    terms = toxicity.learn_lexicon(toxicity.label_words(known))
    assert terms.words == ["rascal", "scoundrel"]
    contexts = toxicity.learn_contexts(known, terms)
    weights = toxicity.fit_weights(toxicity.count_hits(docs, terms, contexts), labels)
    new = docs_of(spark, ["ka lo you rascal mi", "ka lo you rasscal mi", 'he said "you rascal" ka lo', "ka lo mi", None, ""])
    hits = {r["doc_id"]: r for r in toxicity.count_hits(new, terms, contexts).withColumn("score", toxicity.toxic_score(weights)).collect()}
    assert [(hits[i]["direct"], hits[i]["misspelled"], hits[i]["quoted"]) for i in range(4)] == [(1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0)]
    assert hits[0]["score"] > 0.5 and max(hits[i]["score"] for i in (2, 3, 4, 5)) < 0.5
    none = labels.limit(0)
    nothing = toxicity.learn_lexicon(toxicity.label_words(toxicity.evidence(docs, none)))
    assert nothing == ([], [], [])
    assert toxicity.learn_contexts(toxicity.evidence(docs, none), nothing).weights == {}
    assert toxicity.count_hits(docs.limit(0), terms, contexts).count() == 0
    # Near copies of one abusive document do not make its other words telling.
    copies = docs_of(spark, [text(i) for i in range(200)] + [f"{text(0)} unusual story {i}" for i in range(200, 300)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0 or i >= 200)) for i in range(300)], "doc_id bigint, toxic int")
    assert toxicity.learn_lexicon(toxicity.label_words(toxicity.evidence(copies, labels))).words == ["rascal", "scoundrel"]


def test_all_telling_terms_are_kept(spark):
    rows = [(f"bad{i}", 40, 0) for i in range(6000)] + [(f"word{i}", 10, 90) for i in range(6000)]
    terms = spark.createDataFrame(rows, "term string, toxic bigint, clean bigint")
    assert toxicity.telling(terms) == sorted(f"bad{i}" for i in range(6000))


def test_documents_that_share_a_passage_are_no_copies(spark):
    passage = " ".join(made_up_words(1, 40))
    texts = [f"{passage} " + " ".join(f"own{i}x{k}" for k in range(60)) for i in range(40)]
    texts += [f"{texts[0]} and more", texts[3]]
    # Ids 40 and 41 are copies; labelled ids outside the held-out fold are evidence.
    labels = spark.createDataFrame([(i, i % 2) for i in range(42)], "doc_id bigint, toxic int")
    known = toxicity.evidence(docs_of(spark, texts), labels)
    labelled = [i for i in range(42) if zlib.crc32(str(i).encode()) % 5]
    first = [i for i in labelled if i < 40 or {40: 0, 41: 3}[i] not in labelled]
    assert sorted(r["doc_id"] for r in known.collect()) == first


def test_words_nearby_tell_reports_from_abuse(spark):
    # Made-up insults in made-up prose; clean documents report them without quotation marks.
    def text(i, report):
        words = made_up_words(i, 80)
        at = 10 + i % 40
        words[at:at + 1] = ["reportedly", "called", "rascal"] if report else ["utter", "rascal"]
        return " ".join(words)

    texts = [text(i, i % 4 == 0) for i in range(400)] + [" ".join(made_up_words(i, 80)) for i in range(400, 800)]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 400 and i % 4 != 0)) for i in range(800)], "doc_id bigint, toxic int")
    known, terms = toxicity.evidence(docs, labels), toxicity.Lexicon(["rascal"], [], [])
    contexts = toxicity.learn_contexts(known, terms)
    assert set(contexts.weights) == {"reportedly", "called", "utter"} and contexts.weights["utter"] > 0 > contexts.weights["called"]
    hits = toxicity.count_hits(docs, terms, contexts)
    held = {r["doc_id"]: r for r in hits.collect() if r["doc_id"] < 400 and not zlib.crc32(str(r["doc_id"]).encode()) % 5}
    assert len(held) > 50 and all((r["direct"], r["quoted"]) == ((0, 1) if i % 4 == 0 else (1, 0)) for i, r in held.items())
    weights = toxicity.fit_weights(hits, labels)
    new = docs_of(spark, ["ka lo reportedly called rascal mi", "ka lo utter rascal mi"])
    scores = toxicity.count_hits(new, terms, contexts).select("doc_id", toxicity.toxic_score(weights).alias("score")).orderBy("doc_id").collect()
    assert scores[0]["score"] < 0.5 < scores[1]["score"]


def test_class_model_finds_classes_and_beats_single_words(spark):
    pick = random.Random(8)
    texts = [" ".join(pick.choice([f"{kind}{k}" for k in range(12)]) for _ in range(20) for kind in ("det", "noun", "verb")) for _ in range(150)]
    docs = docs_of(spark, texts + ODD_TEXTS)
    rows = {r["doc_id"]: r for r in class_model.score_texts(docs, F.col("doc_id") % 5 != 1, classes=4).collect()}
    assert len(rows) == 160 and all(r["score"] < 0 for r in rows.values())
    held = [rows[i] for i in range(150) if i % 5 == 1]
    assert sum(r["score"] for r in held) > 0.8 * sum(r["base_score"] for r in held)
    counts = Counter(w for i, t in enumerate(texts + ODD_TEXTS) if i % 5 != 1 for w in [*words_of(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""])
    assert rows[0]["train_tokens"] == sum(counts.values())
    assert rows[1]["n_known"] == sum(counts[w] > 0 for w in [*words_of(texts[1]), ""])
    assert class_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_classes_rest_on_the_counts_of_all_batches(spark, monkeypatch):
    # The core words 2 to 5 follow each other in turn, so each is a class.  Word 6 + k stands before core word 2 + k three
    # times, and after each other core word once, so it behaves like the core word before 2 + k.
    monkeypatch.setattr(class_model, "CORE", 1)
    rows = [(True, [2 + before, 6 + k, 2 + k, class_model.END]) for k in range(4) for before in range(4) if before != k]
    rows.append((True, [2, 3, 4, 5] * 20 + [class_model.END]))
    tokens = spark.createDataFrame(rows, "training boolean, tokens array<int>").coalesce(1)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for records in (1, 1000):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", records)
            of = class_model.learn_classes(tokens, np.array([26] * 4 + [3] * 4), 4, rounds=(0,))
            assert len(set(of[2:6])) == 4 and of[6:].tolist() == of[[5, 2, 3, 4]].tolist()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_words_outside_the_table_have_classes_too(spark):
    pick = random.Random(8)
    texts = [" ".join(pick.choice([f"{kind}{k}" for k in range(40)]) for _ in range(20) for kind in ("det", "noun", "verb")) for _ in range(150)]
    docs = docs_of(spark, texts + ODD_TEXTS)
    # Table of no word, of about a third of the words, and of all: what it leaves out gives no context, but has a class.
    first, best = None, 150 // 5 * 60 * np.log10(3)
    for frequent, share in ((0, -0.1), (64, 0.2), (1000, 0.8)):
        rows = {r["doc_id"]: r for r in class_model.score_texts(docs, F.col("doc_id") % 5 != 1, frequent=frequent, classes=4).collect()}
        held = [rows[i] for i in range(150) if i % 5 == 1]
        assert sum(r["score"] - r["base_score"] for r in held) > share * best
        bases = {i: r["base_score"] for i, r in rows.items()}
        first = first or bases
        assert bases == pytest.approx(first)
    assert class_model.class_count(100_000_000) > 2 * class_model.class_count(1_000_000) > 4 * class_model.class_count(10_000)


def test_secret_scan_adds_random_strings(spark):
    # Made-up credentials.
    pick = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(pick.choices(letters, k=40)) for _ in range(20)]
    words = ["".join(made_up_words(i, 14))[:40] for i in range(400)]
    texts = [f"use {k} now" for k in keys] + words + ["password = abc", "token: abcdef", "AKIA" + "A1" * 8, "f" * 24, None, ""]
    rows = {r["doc_id"]: r for r in secrets.find_secrets(docs_of(spark, texts)).collect()}
    assert sum(len(rows[i]["random"]) for i in range(20)) >= 16 and not any(rows[i]["random"] for i in range(20, 420))
    assert [[(s["kind"], s["start"], s["end"]) for s in rows[i]["known"]] for i in range(420, 426)] == [
        [], [("assign", 0, 13)], [("access", 0, 20)], [("hex", 0, 24)], [], []]


def test_secret_scan_finds_a_single_key(spark):
    # Made-up credentials, one with digits and one of letters only, among made-up words.
    words = [" ".join(made_up_words(i, 60)) for i in range(100)] + ["".join(made_up_words(i, 14)) for i in range(50)]
    for key in ("q7Zt0XvB3nKe9RwLd5JyHs1GmPc8UfAa2ToViN4x", "QzXvBnKeRwLdJyHsGmPcUfAaToViNxqWjEkYhMbC"):
        rows = {r["doc_id"]: r for r in secrets.find_secrets(docs_of(spark, [f"use {key} now", *words])).collect()}
        assert [(s["start"], s["end"]) for s in rows[0]["random"]] == [(4, 44)] and not any(rows[i]["random"] for i in range(1, 151))


def test_secret_scan_tests_values_without_their_names(spark):
    # A made-up key.
    key, words = "q7Zt0XvB3nKe9RwLd5JyHs1GmPc8UfAa2ToViN4x", [" ".join(made_up_words(i, 60)) for i in range(100)]
    texts = [f"AUTH={key}", f"see ?sig={key}&x=1", f"{key}== end", f"kalomirutesokalomirute={key}"]
    rows = {r["doc_id"]: r for r in secrets.find_secrets(docs_of(spark, texts + words)).collect()}
    assert [[(s["start"], s["end"]) for s in rows[i]["random"]] for i in range(4)] == [[(5, 45)], [(9, 49)], [(0, 42)], [(23, 63)]]
