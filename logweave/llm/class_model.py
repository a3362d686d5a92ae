"""Language-model scores from a class-based bigram model in the manner of Brown clustering.

A word's probability is that of its class after the class before it, times its
share of its class.  Exchange clustering moves words between classes so that class
bigrams are most likely.  The number of classes follows the fourth root of the
vocabulary.  The commonest words, a few per class, are exchanged first; then rounds
over the whole corpus count the classes next to every word and move it to the class
that fits them best.

Every word seen twice has a class.  Tasks hold the commonest ``FREQUENT`` words as a
table, and only these give context.  Classes and counts of all further words stay in
Spark and are joined, so nothing that grows with the vocabulary is broadcast.  Words
seen once share a class with unseen ones.

Tokens are words, with A-Z in lower case, and one end per document.  A text without
words, or null, has only its end.  Repeated rows are scored, and learned from, one by
one.  Without training documents all words are unseen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.storage import stored
from logweave.llm.words import COUNT_BYTES, Words, owners, slices, split_words

FREQUENT = 300_000
CORE = 8  # words per class that are exchanged first
# Least occurrences of the words that choose a class in each round over the corpus; the last takes in all others.
ROUNDS = (64, 0)
RARE, END = 0, 1  # token numbers, and classes, of rare words and of the end
SMOOTHING = 20.0


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts of ``docs``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=COUNT_BYTES):
            words = split_words(batch.column("text"), lower=True)
            n = np.bincount(words.codes, minlength=len(words.vocabulary))
            yield pa.RecordBatch.from_pydict({"word": words.vocabulary.cast(pa.string()), "n": n})

    return docs.select("text").mapInArrow(task, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def least_count(counts: DataFrame, most: int) -> int:
    """The smallest power of two, from 2, that at most ``most`` words reach; words seen once stand for unseen ones."""
    sizes = {r["size"]: r["count"] for r in counts.groupBy(F.floor(F.log2("n")).cast("int").alias("size")).count().collect()}
    total, size = 0, max(sizes, default=1) + 1
    while size > 1 and total + sizes.get(size - 1, 0) <= most:
        size -= 1
        total += sizes.get(size, 0)
    return 2**size


def number_tokens(docs: DataFrame, frequent: pa.Array) -> DataFrame:
    """Every row of ``docs`` with ``row``, ``doc_id``, ``training``, its token numbers and its rare words.

    ``frequent[k]`` has number ``k + 2``; the end closes each list.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values, kind))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words: Words = split_words(batch.column("text"), lower=True)
            number = pc.fill_null(pc.index_in(words.vocabulary, value_set=frequent), -2).to_numpy() + 2
            tokens = number[words.codes]
            rare = tokens == RARE
            ends = np.concatenate([[0], np.cumsum(np.bincount(owners(words.ptr)[rare], minlength=batch.num_rows))])
            strings = words.vocabulary.take(pa.array(words.codes[rare])).cast(pa.string())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "training": batch.column("training"),
                "tokens": lists(np.insert(tokens, words.ptr[1:], END), words.ptr + np.arange(len(words.ptr)), pa.int32()),
                "rare": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), strings)})

    numbered = docs.select("doc_id", "text", "training").mapInArrow(
        task, f"doc_id {kind}, training boolean, tokens array<int>, rare array<string>")
    return stored(numbered.withColumn("row", F.monotonically_increasing_id()), "tokens")


def _carried(classes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """For every place, the class of the latest known token before it; documents begin after an end."""
    latest = np.maximum.accumulate(np.where(known, np.arange(len(classes)), -1))
    before = np.concatenate([[-1], latest[:-1]])
    return np.where(before >= 0, classes[before], END)


def class_count(words: int) -> int:
    """The number of classes for a vocabulary of ``words``."""
    return max(2, round(3 * words**0.25))


def _tally(tokens: DataFrame, count, names: list[str]) -> pa.Table:
    """Sum the counts that ``count`` makes of each batch's token numbers; their keys must be few."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys, n = count(batch.column("tokens").flatten().to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(k, pa.int32()) for k in keys] + [pa.array(n, pa.int64())], [*names, "n"])

    made = tokens.where("training").select("tokens").mapInArrow(task, ", ".join(f"{c} int" for c in names) + ", n bigint")
    return made.groupBy(*names).agg(F.sum("n").alias("n")).toArrow()


def _square(found: pa.Table, size: int) -> np.ndarray:
    """Counts of pairs as a matrix."""
    table = np.zeros((size, size))
    table[found["first"].to_numpy(), found["second"].to_numpy()] = found["n"].to_numpy()
    return table


def exchange(bigrams: np.ndarray, classes: int, rounds: int = 10) -> np.ndarray:
    """Move words, one at a time, to the class that makes the class bigrams most likely, until none moves."""
    size = len(bigrams)
    of = np.arange(size) % classes

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    member = np.eye(classes)[of]
    table = member.T @ bigrams @ member
    for _ in range(rounds):
        moved = 0
        for word in range(size):
            own, itself = of[word], bigrams[word, word]
            right, left = (np.bincount(of, n, classes) for n in (bigrams[word], bigrams[:, word]))
            right[own] -= itself
            left[own] -= itself
            table[own] -= right
            table[:, own] -= left
            table[own, own] -= itself
            rows, columns, cell = table + right, table + left[:, None], np.diagonal(table)
            gain = (f(rows) - f(table)).sum(1) + (f(columns) - f(table)).sum(0)
            gain += f(cell + right + left + itself) + f(cell) - f(np.diagonal(rows)) - f(np.diagonal(columns))
            for sums, more in ((table.sum(1), right.sum() + itself), (table.sum(0), left.sum() + itself)):
                gain -= f(sums + more) - f(sums)
            best = int(gain.argmax())
            best = best if gain[best] > gain[own] + 1e-9 else own
            table[best] += right
            table[:, best] += left
            table[best, best] += itself
            moved += best != own
            of[word] = best
        if not moved:
            break
    return of


def affinity(steps: np.ndarray) -> np.ndarray:
    """How much likelier each class follows each than by chance, as a logarithm."""
    chance = np.outer(steps.sum(1), steps.sum(0)) / max(steps.sum(), 1)
    return np.log((steps + 0.5) / (chance + 0.5))


def _best_class(contexts: np.ndarray, fit: np.ndarray) -> np.ndarray:
    """The class that fits the counts of classes before (left half) and after each word; never that of rare words or the end."""
    size = len(fit)
    return (contexts[:, :size] @ fit + contexts[:, size:] @ fit.T)[:, 2:].argmax(1) + 2


def class_steps(tokens: DataFrame, of: np.ndarray, size: int) -> np.ndarray:
    """How often each class directly follows each."""

    def steps(numbers: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        own = of[numbers]
        n = np.bincount(np.append(END, own[:-1]) * size + own, minlength=size * size)
        keys = np.flatnonzero(n)
        return [keys // size, keys % size], n[keys]

    return _square(_tally(tokens, steps, ["first", "second"]), size)


def exchange_round(tokens: DataFrame, of: np.ndarray, movers: np.ndarray, size: int) -> np.ndarray:
    """The classes after each word of ``movers`` (a mask over token numbers) has gone to the class that fits its neighbours best.

    Each batch sends one row per word with its counts of neighbouring classes; sorted
    by word, they are added up as they stream in, so no word's rows are held together.
    """
    steps = class_steps(tokens, of, size)
    steps[RARE], steps[:, RARE] = 0, 0  # stands for words without a class so far
    fit = affinity(steps)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers = batch.column("tokens").flatten().to_numpy()
            own, at = of[numbers], np.flatnonzero(movers[numbers])
            sides = np.append(END, own[:-1])[at], np.append(own[1:], END)[at]
            keys = np.concatenate([(numbers[at].astype(np.int64) * 2 + k) * size + side for k, side in enumerate(sides)])
            keys, n = np.unique(keys[np.concatenate(sides) != RARE], return_counts=True)
            words, context = np.divmod(keys, 2 * size)
            starts = np.flatnonzero(np.diff(words, prepend=-1))
            ends = pa.array(np.append(starts, len(words)).astype(np.int32))
            yield pa.RecordBatch.from_pydict({"token": pa.array(words[starts], pa.int32()),
                                              "context": pa.ListArray.from_arrays(ends, pa.array(context, pa.int16())),
                                              "n": pa.ListArray.from_arrays(ends, pa.array(n, pa.int32()))})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sums = np.zeros(0, np.int32), np.zeros((0, 2 * size))

        def chosen(words: np.ndarray, contexts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"token": pa.array(words, pa.int32()), "class": pa.array(_best_class(contexts, fit), pa.int32())})

        for batch in batches:
            for part in (batch.slice(k, 4096) for k in range(0, batch.num_rows, 4096)):
                words, row = np.unique(np.append(last, part.column("token").to_numpy()), return_inverse=True)
                lists = part.column("context")
                cells = np.repeat(row[len(last):], lists.value_lengths().to_numpy()) * 2 * size + lists.flatten().to_numpy()
                table = np.bincount(cells, part.column("n").flatten().to_numpy(), len(words) * 2 * size).reshape(len(words), -1)
                table[row[:len(last)]] += sums
                yield chosen(words[:-1], table[:-1])
                last, sums = words[-1:], table[-1:]
        yield chosen(last, sums)

    counted = tokens.where("training").select("tokens").mapInArrow(count, "token int, context array<smallint>, n array<int>")
    found = counted.repartition("token").sortWithinPartitions("token").mapInArrow(choose, "token int, class int").toArrow()  # bounded by the table
    moved = of.copy()
    moved[found["token"].to_numpy()] = found["class"].to_numpy()
    return moved


def learn_classes(tokens: DataFrame, counts: np.ndarray, classes: int, rounds: tuple[int, ...] = ROUNDS) -> np.ndarray:
    """The class of every token number; ``counts`` are those of the words of the table, the commonest first."""
    size, core = classes + 2, min(len(counts), CORE * classes)
    of = np.zeros(len(counts) + 2, np.int64)
    of[END] = END
    if not core:
        return of

    def pairs(numbers: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        known = (numbers > END) & (numbers < core + 2)
        at = np.flatnonzero(known[:-1] & known[1:])
        keys, n = np.unique((numbers[at].astype(np.int64) - 2) * core + numbers[at + 1] - 2, return_counts=True)
        return [keys // core, keys % core], n

    of[2:core + 2] = exchange(_square(_tally(tokens, pairs, ["first", "second"]), core), classes) + 2
    for least in rounds:
        movers = np.append([False, False], counts >= least) if least else of == RARE
        movers[RARE] = False
        of = exchange_round(tokens, of, movers, size)
    of[2:][of[2:] == RARE] = 2  # words that only stand next to words without a class
    return of


def tail_words(tokens: DataFrame, of: np.ndarray) -> DataFrame:
    """``(row, training, word, before)``: every occurrence of a word outside the table, with the class before it."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers, rare = batch.column("tokens").flatten().to_numpy(), batch.column("rare")
            before = _carried(of[numbers], numbers != RARE)[numbers == RARE]
            rows = pa.array(np.repeat(np.arange(batch.num_rows), rare.value_lengths().to_numpy()))
            yield pa.RecordBatch.from_arrays([batch.column("row").take(rows), batch.column("training").take(rows), rare.flatten(), pa.array(before, pa.int32())],
                                             ["row", "training", "word", "before"])

    return tokens.select("row", "training", "tokens", "rare").mapInArrow(task, "row bigint, training boolean, word string, before int")


def tail_classes(tail: DataFrame, fit: np.ndarray) -> DataFrame:
    """``(word, seen, class, contexts)`` for the words of training texts outside the table; words seen once stay in the class of rare words."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 4096) for k in range(0, batch.num_rows, 4096)):
                lists = part.column("contexts")
                before, n = (lists.flatten().field(k).to_numpy() for k in (0, 1))
                cells = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy()) * len(fit) + before
                table = np.bincount(cells, n, part.num_rows * len(fit)).reshape(part.num_rows, -1)
                best = np.where(part.column("seen").to_numpy() > 1, _best_class(np.hstack([table, np.zeros_like(table)]), fit), RARE)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(best, pa.int32())], [*part.schema.names, "class"])

    # Words outside the table are never hot, so one shuffle by word serves both steps.
    pairs = tail.where("training").select("word", "before").repartition("word").groupBy("word", "before").agg(F.count("*").alias("n"))
    words = pairs.groupBy("word").agg(F.sum("n").alias("seen"), F.collect_list(F.struct("before", "n")).alias("contexts"))  # one item per class
    kind = words.schema["contexts"].dataType.simpleString()
    return stored(words.mapInArrow(task, f"word string, seen bigint, contexts {kind}, class int"), "tail-classes")


def transitions(tokens: DataFrame, of: np.ndarray, size: int) -> np.ndarray:
    """How often each class follows each, words outside the table aside: rows are the latest class of a word of the table."""

    def steps(numbers: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        kept = numbers != RARE
        n = np.bincount((_carried(of[numbers], kept) * size + of[numbers])[kept], minlength=size * size)
        keys = np.flatnonzero(n)
        return [keys // size, keys % size], n[keys]

    return _square(_tally(tokens, steps, ["first", "second"]), size)


def score_texts(docs: DataFrame, training: Column, frequent: int = FREQUENT, classes: int | None = None) -> DataFrame:
    """Per row of ``docs``: ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` of a smoothed unigram model and ``score``.

    Scores are log10 probabilities of the whole text, end included.  ``training``
    says which rows the model learns from.  Without ``classes``, their number follows
    the vocabulary.
    """
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    counts = stored(count_words(docs.where("training")), "counts")
    ends = docs.where("training").count()
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("words"), F.count_if(F.col("n") > 1).alias("repeated")).first()
    all_tokens, distinct = (total["n"] or 0) + ends, total["words"] + (ends > 0)
    once = total["words"] - total["repeated"]
    classes = classes or class_count(total["repeated"])
    table = counts.where(F.col("n") >= least_count(counts, frequent)).toArrow()  # at most ``frequent`` rows
    table = table.take(pc.sort_indices(table, sort_keys=[("n", "descending"), ("word", "ascending")])).combine_chunks()
    common, own_counts = table["word"].combine_chunks().cast(pa.large_string()), table["n"].to_numpy().astype(float)
    tokens = number_tokens(docs, common)
    of = learn_classes(tokens, own_counts, classes)
    steps = transitions(tokens, of, classes + 2)
    tail = tail_words(tokens, of)
    tail_table = tail_classes(tail, affinity(steps))
    more = tail_table.select("class", F.explode("contexts").alias("of")).groupBy("of.before", "class").agg(F.sum("of.n").alias("n")).toArrow()
    np.add.at(steps, (more["before"].to_numpy(), more["class"].to_numpy()), more["n"].to_numpy())

    # Class shares: of what follows a class, drawn towards the overall shares; words within a class by count.
    overall = (steps.sum(0) + 0.5) / (steps.sum() + 0.5 * len(steps))
    follow = np.log10((steps + SMOOTHING * overall) / (steps.sum(1, keepdims=True) + SMOOTHING))
    n = np.concatenate([[0.0, ends], own_counts])
    log_mass = np.log10(np.maximum(steps.sum(0), 0.5))
    log_mass[RARE] = np.log10(once + 0.5 * (once + 1))
    within = np.log10(np.maximum(n, 0.5)) - log_mass[of]
    unigram = np.log10((n + 0.5) / (all_tokens + 0.5 * (distinct + 1)))
    known = (n > 0).astype(np.int64)
    kind = tokens.schema["doc_id"].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column("tokens")
            numbers, starts = lists.flatten().to_numpy(), lists.offsets.to_numpy()
            starts = (starts - starts[0])[:-1]
            own, kept = of[numbers], numbers != RARE
            logs = follow[_carried(own, kept), own] + within[numbers]
            sums = [np.add.reduceat(x * kept, starts) for x in (known[numbers], unigram[numbers], logs)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(np.diff(np.append(starts, len(numbers)))), *map(pa.array, sums)],
                ["row", "doc_id", "n_tokens", "known", "base", "logs"])

    scored = tokens.select("row", "doc_id", "tokens").mapInArrow(
        task, f"row bigint, doc_id {kind}, n_tokens bigint, known bigint, base double, logs double")
    before, after = np.indices(follow.shape).reshape(2, -1)
    cells = docs.sparkSession.createDataFrame(pa.table({"before": pa.array(before, pa.int32()), "class": pa.array(after, pa.int32()),
                                                        "log": (follow - log_mass).ravel()}))
    seen, own_class = F.coalesce("seen", F.lit(0)), F.coalesce("class", F.lit(RARE)).alias("class")
    placed = tail.join(tail_table.select("word", "seen", "class"), "word", "left").select("row", "before", own_class, seen.alias("seen"))
    tails = placed.join(F.broadcast(cells), ["before", "class"]).groupBy("row").agg(  # one cell per pair of classes
        F.count("*").alias("words"), F.count_if(F.col("seen") > 0).alias("more"), F.sum(F.log10(F.col("seen") + 0.5)).alias("log_counts"),
        F.sum(F.col("log") + F.log10(F.when(F.col("class") == RARE, F.col("seen") + 0.5).otherwise(F.col("seen")))).alias("tail_logs"))
    all_mass = float(np.log10(all_tokens + 0.5 * (distinct + 1)))
    zero = F.lit(0.0)
    return scored.join(tails, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(int(all_tokens)).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("log_counts", zero) - F.coalesce("words", F.lit(0)) * all_mass).alias("base_score"),
        (F.col("logs") + F.coalesce("tail_logs", zero)).alias("score"))
