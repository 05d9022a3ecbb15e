"""Log-probabilities of texts under a class-based bigram model.

Exchange clustering gives every word a class (Brown et al., "Class-Based
n-gram Models of Natural Language", 1992): words move to the class that
raises the likelihood of the training text most, all parts of the vocabulary
at once as in Uszkoreit and Brants, "Distributed Word Clustering for Large
Scale Class-Based Language Modeling", 2008. A word's probability is that of
its class after the class before it, times its share of its class.

Counts cover every training text and every word. First the frequent words are
clustered, while the others stand together by their endings. Then each of the
others, even one seen once, takes the class that its own neighbours' classes
speak for most, which needs no counts of word pairs. Only words that training
texts don't have keep the class of their ending.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.common import small_batches, store, words

CLASSES = 64
# Clustering ends when two rounds, in which each word may move once, bring less than this in nats a token.
LEAST_GAIN = 1e-3
# Words that are clustered first: one in this many tokens or more, and seen this often. So they are 100,000 at most.
CORE_TOKENS = 100_000
CORE_FROM = 5
ENDINGS = 1024
ENDING_BYTES = 3
# Words that every task holds; the counts and classes of the others are joined.
WORDS_HELD = 250_000
WORDS_AT_ONCE = 500_000
UNITS_AT_ONCE = 256
KEYS_AT_ONCE = 4096
SMOOTHING = 0.5


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Word counts of one task's texts, in parts of bounded size."""
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(words(text))
            if len(counts) > WORDS_HELD:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                counts.clear()
    if counts:
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def ending(word: bytes) -> int:
    return zlib.crc32(word[-ENDING_BYTES:]) % ENDINGS


@dataclass
class Lexicon:
    """The frequent words by rank, with their counts and units of clustering.

    Unit 0 is the end of a text, then come the ``core`` most frequent words
    with units of their own, then the endings, which all other words share.
    """
    held: dict[bytes, int]
    counts: np.ndarray
    core: int

    def __post_init__(self):
        self.unit_of = np.array([1 + i if i < self.core else self.shared_unit(w) for i, w in enumerate(self.held)], np.int64)

    def shared_unit(self, word: bytes) -> int:
        return 1 + self.core + ending(word)

    def ranks(self, tokens: list[bytes]) -> np.ndarray:
        """Ranks among the held words; -1 for others."""
        find = self.held.get
        return np.fromiter((find(t, -1) for t in tokens), np.int64, len(tokens))

    def look_up(self, tokens: list[bytes], of_held: np.ndarray, other) -> tuple[np.ndarray, np.ndarray]:
        """A value for each token, by ``other`` for words that aren't held, and the tokens' ranks."""
        ranks = self.ranks(tokens)
        values = np.zeros(len(tokens), np.int64)
        values[ranks >= 0] = of_held[ranks[ranks >= 0]]
        absent = np.flatnonzero(ranks < 0)
        values[absent] = [other(tokens[i]) for i in absent.tolist()]
        return values, ranks


def build_lexicon(counts: DataFrame, core_from: float, words_held: int) -> tuple[Lexicon, DataFrame]:
    """Hold the core, and the words above the lowest count that at most ``words_held`` words reach.

    Also returns the other words with their counts.
    """
    level = F.floor(F.log2("n") * 16).cast("int")
    sizes = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).toPandas()
    reached = sizes["level"][sizes["count"].cumsum() <= words_held]
    is_held = (level >= (1 << 30 if reached.empty else int(reached.min()))) | (F.col("n") >= core_from)
    held = counts.where(is_held).toPandas().sort_values(["n", "word"], ascending=[False, True])
    lexicon = Lexicon({bytes(w): i for i, w in enumerate(held["word"])}, held["n"].to_numpy(np.float64), int((held["n"] >= core_from).sum()))
    return lexicon, counts.where(~is_held)


def long_sequences(batches: Iterator[pd.DataFrame], tokens_of) -> Iterator[np.ndarray]:
    """What ``tokens_of`` gives for the words of each text, strung together with zeros for the ends."""
    end = np.zeros((1, 2), np.int64)
    sequence, size = [end], 0
    for batch in batches:
        for text in batch["text"]:
            tokens = words(text)
            sequence += [tokens_of(tokens), end]
            size += len(tokens) + 1
            if size > WORDS_AT_ONCE:
                yield np.concatenate(sequence)
                sequence, size = [end], 0
    if size:
        yield np.concatenate(sequence)


def pair_counts(shared):
    """Counts of neighbouring units in one task's texts, ends included on both sides."""
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = shared.value
        for rows in long_sequences(batches, lambda tokens: np.column_stack(lexicon.look_up(tokens, lexicon.unit_of, lexicon.shared_unit))):
            pairs, n = np.unique(rows[:-1, 0] << 32 | rows[1:, 0], return_counts=True)
            yield pd.DataFrame({"before": pairs >> 32, "after": pairs & 0xFFFFFFFF, "n": n})
    return counts


def word_key(word: bytes) -> int:
    """A negative number that stands for a word outside the lexicon."""
    return -1 - (xxhash.xxh64_intdigest(word) >> 1)


def classes_around(shared, of_unit: np.ndarray, classes: int):
    """The classes before and after each word outside the core, for every place in one task's texts.

    A word is its rank in the lexicon or its ``word_key``. Classes after it are raised by ``classes``.
    """
    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = shared.value
        kind = np.min_scalar_type(2 * classes)

        def tokens_of(tokens: list[bytes]) -> np.ndarray:
            units, ranks = lexicon.look_up(tokens, lexicon.unit_of, lexicon.shared_unit)
            absent = np.flatnonzero(ranks < 0)
            ranks[absent] = [word_key(tokens[i]) for i in absent.tolist()]
            return np.column_stack((units, ranks))

        for rows in long_sequences((b.to_pandas() for b in batches), tokens_of):
            of_token, keys = of_unit[rows[:, 0]], rows[:, 1]
            places = np.flatnonzero(rows[:, 0] > lexicon.core)
            places = places[np.argsort(keys[places], kind="stable")]
            pairs = np.column_stack((of_token[places - 1], of_token[places + 1].astype(np.int64) + classes)).astype(kind)
            starts = np.flatnonzero(np.diff(keys[places], prepend=keys[places[:1]] - 1))
            cuts = (np.append(starts, len(places)) * 2 * kind.itemsize).astype(np.int32)
            found = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(pairs.tobytes())])
            whole = pa.RecordBatch.from_pydict({"key": keys[places[starts]], "around": found})
            yield from (whole.slice(start, KEYS_AT_ONCE) for start in range(0, len(starts), KEYS_AT_ONCE))
    return around


def place_words(around: DataFrame, follows: np.ndarray) -> DataFrame:
    """``key, class``: the class that raises the likelihood most where the word stands, given the classes around it.

    No word here has more than one in ``CORE_TOKENS`` of all places, so none
    fills a task. A task goes through its words in order and holds a few thousand at once.
    """
    classes = len(follows)
    width, kind = 2 * classes, np.min_scalar_type(2 * classes)
    logs = np.log(follows + SMOOTHING)
    share = np.log(follows.sum(0) + SMOOTHING * classes) + np.log(follows.sum(1) + SMOOTHING * classes)

    def decided(keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        before, after = sums[:, :classes], sums[:, classes:]
        gain = before @ logs + after @ logs.T - before.sum(1)[:, None] * share
        return pa.RecordBatch.from_pydict({"key": keys, "class": 1 + gain[:, 1:].argmax(1).astype(np.int32)})

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last word of a batch may go on in the next one.
        last, sums = np.zeros(0, np.int64), np.zeros((0, width))
        for whole in batches:
            for start in range(0, whole.num_rows, KEYS_AT_ONCE):
                batch = whole.slice(start, KEYS_AT_ONCE)
                found = batch.column("around").to_pylist()
                keys, at = np.unique(np.concatenate((last, batch.column("key").to_numpy())), return_inverse=True)
                of_place = np.repeat(at[len(last):], [len(f) // kind.itemsize for f in found])
                total = np.bincount(of_place * width + np.frombuffer(b"".join(found), kind), minlength=len(keys) * width).reshape(-1, width).astype(np.float64)
                total[at[:len(last)]] += sums
                yield decided(keys[:-1], total[:-1])
                last, sums = keys[-1:], total[-1:]
        yield decided(last, sums)

    return around.repartition("key").sortWithinPartitions("key").mapInArrow(placed, "key long, class int")


def listed(batch: pa.RecordBatch, column: str, counts: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The neighbours in all rows of a batch: the row of each, its unit and its count."""
    lists = batch.column(column)
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return rows, lists.flatten().to_numpy(), batch.column(counts).flatten().to_numpy()


def added_up(pairs: DataFrame, k: int) -> np.ndarray:
    """The table of class pairs from the rows ``pair, n`` of all tasks."""
    total = np.zeros(k * k)
    for pair, n in pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        total[pair] = n
    return total.reshape(k, k)


def filled(total: np.ndarray) -> pa.RecordBatch:
    at = np.flatnonzero(total)
    return pa.RecordBatch.from_pydict({"pair": at.astype(np.int32), "n": total[at].astype(np.int64)})


def class_pairs(contexts: DataFrame, classes: np.ndarray, k: int) -> np.ndarray:
    """How often each class follows each other, from every unit's followers."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(k * k)
        for batch in batches:
            rows, after, n = listed(batch, "after", "n_after")
            own = classes[batch.column("unit").to_numpy()].astype(np.int64)
            total += np.bincount(own[rows] * k + classes[after], n, k * k)
        yield filled(total)

    return added_up(contexts.select("unit", "after", "n_after").mapInArrow(partial, "pair int, n long"), k)


def xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def best_classes(pairs: np.ndarray, own: np.ndarray, before: np.ndarray, after: np.ndarray, both: np.ndarray) -> np.ndarray:
    """The class that each unit fits best in, given its counts with the classes around it.

    A row of ``before`` and ``after`` counts the classes on either side of a
    unit, and ``both`` how often it follows itself. Each unit is first taken
    out of its own class, then the gain in log-likelihood is compared for each class.
    """
    each = np.arange(len(own))
    # Neighbours that are the unit itself move along with it.
    moving = [before.copy(), after.copy()]
    for side in moving:
        side[each, own] -= both
    gain = np.zeros(before.shape)
    for table, near, far, moved in ((pairs, before, after, moving[0]), (pairs.T, after, before, moving[1])):
        row, other = np.nonzero(moved)
        if len(row):
            rest, home = table[other], own[row]
            rest[np.arange(len(row)), home] -= near[row, other]
            at = np.flatnonzero(other == home)
            rest[at] -= far[row[at]]
            rest[at, home[at]] += both[row[at]]
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            gain[row[starts]] += np.add.reduceat(xlogx(rest + moved[row, other][:, None]) - xlogx(rest), starts)
    inner = np.tile(pairs.diagonal(), (len(own), 1))
    inner[each, own] += both - before[each, own] - after[each, own]
    b, a = moving
    gain += xlogx(inner + b + a + both[:, None]) - xlogx(inner + b) - xlogx(inner + a) + xlogx(inner)
    left, right = pairs.sum(1) - before, pairs.sum(0) - after
    left[each, own] += both - after.sum(1)
    right[each, own] += both - before.sum(1)
    gain -= xlogx(left + after.sum(1)[:, None]) - xlogx(left) + xlogx(right + before.sum(1)[:, None]) - xlogx(right)
    gain[:, 0] = -np.inf
    return np.where(gain.max(1) > gain[each, own] + 1e-6, gain.argmax(1), own)


def information(pairs: np.ndarray) -> float:
    """What a class tells about the next one, in nats a token."""
    total = max(pairs.sum(), 1)
    return float(xlogx(pairs).sum() - xlogx(pairs.sum(0)).sum() - xlogx(pairs.sum(1)).sum() + xlogx(total)) / total


def unit_contexts(pairs: DataFrame) -> DataFrame:
    """The neighbours of each unit on both sides, at most as many as there are units."""
    def side(unit: str, other: str) -> DataFrame:
        return pairs.groupBy(F.col(unit).alias("unit")).agg(F.collect_list(other).alias(other), F.collect_list("n").alias(f"n_{other}"))

    # Every unit has neighbours on both sides, as ends stand around each text.
    return store(side("before", "after").join(side("after", "before"), "unit"), "lm-contexts")


def cluster(pairs: DataFrame, units: int, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """The class of each unit, and how often the classes follow each other. Class 0 holds the end of a text alone.

    In every round a different half of the units may move, each by itself
    against the classes as they stood, and the moves are then taken together.
    Tasks get the classes as one small number per unit.
    """
    contexts = unit_contexts(pairs)
    of_unit = np.concatenate(([0], 1 + np.arange(units - 1) % (classes - 1))).astype(np.min_scalar_type(classes))
    standing = class_pairs(contexts, of_unit, classes)
    reached, turn = [information(standing)], 0
    while turn < 2 or reached[-1] > reached[-3] + LEAST_GAIN:
        def moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, whole.num_rows, UNITS_AT_ONCE):
                    batch = whole.slice(start, UNITS_AT_ONCE)
                    unit, size = batch.column("unit").to_numpy(), batch.num_rows
                    around = []
                    for name in ("before", "after"):
                        rows, others, n = listed(batch, name, f"n_{name}")
                        around.append(np.bincount(rows * classes + of_unit[others], n, size * classes).reshape(size, classes))
                    itself = others == unit[rows]
                    both = np.bincount(rows[itself], n[itself], size)
                    new = best_classes(standing, of_unit[unit].astype(np.int64), *around, both)
                    yield pa.RecordBatch.from_pydict({"unit": unit, "class": new.astype(np.int32)})

        turned = contexts.where((F.col("unit") > 0) & (F.pmod(F.xxhash64(F.col("unit").cast("long"), F.lit(turn // 2)), F.lit(2)) == turn % 2))
        moved = turned.mapInArrow(moves, "unit int, class int").toPandas()
        of_unit = of_unit.copy()
        of_unit[moved["unit"].to_numpy()] = moved["class"].to_numpy()
        standing = class_pairs(contexts, of_unit, classes)
        reached.append(information(standing))
        turn += 1
    return of_unit, standing


@dataclass
class WordClasses:
    """The class of every word.

    ``of_held`` has those of the lexicon's words by rank and ``of_ending``
    those of words that training texts don't have. ``others`` has the word,
    count and class of all the rest. The numbers are those of the training
    texts, their tokens with the ends, and distinct tokens.
    """
    lexicon: Lexicon
    of_held: np.ndarray
    of_ending: np.ndarray
    others: DataFrame
    texts: int
    tokens: int
    types: int


@dataclass
class ClassModel:
    """What scores are made of; logarithms have base 10.

    ``steps`` is the log-probability of each class after each other, and
    ``bases`` the logarithm of each class's smoothed size.
    """
    words: WordClasses
    steps: np.ndarray
    bases: np.ndarray


def classify_words(texts: DataFrame, classes: int, words_held: int) -> WordClasses:
    """Cluster the core, then place every other word by the classes around it."""
    small_batches(texts.sparkSession)
    texts = texts.select("text")
    counts = store(texts.mapInPandas(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "lm-words")
    ends = texts.count()
    types, total = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    tokens = total + ends
    lexicon, others = build_lexicon(counts, max(CORE_FROM, tokens / CORE_TOKENS), words_held)
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)
    pairs = store(texts.mapInPandas(pair_counts(shared), "before int, after int, n long").groupBy("before", "after").agg(F.sum("n").alias("n")), "lm-pairs")
    of_unit, follows = cluster(pairs, 1 + lexicon.core + ENDINGS, classes)
    around = texts.mapInArrow(classes_around(shared, of_unit, classes), "key long, around binary")
    placed = store(place_words(around, follows), "lm-placed")
    of_held = of_unit[lexicon.unit_of]
    found = placed.where("key >= 0").toPandas()
    of_held[found["key"].to_numpy()] = found["class"].to_numpy()

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(key=[word_key(bytes(w)) for w in batch["word"]])

    others = others.mapInPandas(keyed, "word binary, n long, key long").join(placed, "key").select("word", "n", "class")
    return WordClasses(lexicon, of_held, of_unit[1 + lexicon.core:], store(others, "lm-others"), ends, tokens, types + (ends > 0))


def fit_class_model(texts: DataFrame, classes: int = CLASSES, words_held: int = WORDS_HELD) -> ClassModel:
    """Fit the model on the column ``text`` of all rows; null texts have an end and no words.

    ``words_held`` bounds the memory of a task and changes no result.
    """
    found = classify_words(texts, classes, words_held)
    return fit_steps(class_paths(texts.select("text"), found), found, classes)


def fit_steps(paths: DataFrame, found: WordClasses, classes: int) -> ClassModel:
    """Count how the classes of the training texts follow each other."""
    kind = found.of_held.dtype

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes * classes)
        for batch in batches:
            for path in token_classes(batch.to_pandas(), kind):
                total += np.bincount(path[:-1] * classes + path[1:], minlength=classes * classes)
        yield filled(total)

    follows = added_up(paths.select("_path", "_at", "_class").mapInArrow(partial, "pair int, n long"), classes)
    sizes = np.column_stack((np.bincount(found.of_held, minlength=classes), np.bincount(found.of_held, found.lexicon.counts, classes))).astype(np.float64)
    for of_class, *more in found.others.groupBy("class").agg(F.count(F.lit(1)), F.sum("n")).collect():
        sizes[of_class] += more
    steps = np.log10((follows + SMOOTHING) / (follows + SMOOTHING).sum(1, keepdims=True))
    # Each class keeps a share for the words of that class that training texts don't have.
    bases = np.log10(sizes[:, 1] + SMOOTHING * (sizes[:, 0] + 1))
    return ClassModel(found, steps, bases)


def class_paths(docs: DataFrame, found: WordClasses) -> DataFrame:
    """Replace ``text`` by the classes of its tokens, their number and what is known of their words.

    ``_path`` has a class for each word; those at ``_at`` are to be replaced
    by ``_class``. ``_words`` sums the logarithms of the words' smoothed counts.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((found.lexicon, found.of_held, found.of_ending))
    kept = [c for c in docs.columns if c != "text"]

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon, of_held, of_ending = shared.value
        logs = np.log10(lexicon.counts + SMOOTHING)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            out = []
            for text in batch["text"]:
                tokens = words(text)
                path, ranks = lexicon.look_up(tokens, of_held, lambda word: of_ending[ending(word)])
                held, absent = ranks[ranks >= 0], np.flatnonzero(ranks < 0).tolist()
                out.append((row, len(tokens), len(held), logs[held].sum(), path.astype(of_held.dtype).tobytes(),
                            [{"at": i, "word": tokens[i]} for i in absent]))
                row += 1
            new = pd.DataFrame(out, columns=["_row", "_size", "_held", "_logs", "_path", "_rare"])
            yield pd.concat([batch[kept].reset_index(drop=True), new], axis=1)

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name in kept)
    rows = store(docs.mapInPandas(scored, f"{fields}_row long, _size long, _held long, _logs double, _path binary, "
                                          "_rare array<struct<at: int, word: binary>>"), "lm-paths")
    # Words that the lexicon doesn't hold: their counts, and the classes of those that training texts have.
    seen = F.col("class").isNotNull()
    rare = (rows.select("_row", F.explode("_rare").alias("_rare")).select("_row", "_rare.*").join(found.others, "word", "left")
            .groupBy("_row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("_more"), F.count("n").alias("_seen"),
                                 F.collect_list(F.when(seen, F.struct("at", "class"))).alias("_found")))
    return rows.drop("_rare").join(rare, "_row", "left").select(
        *kept, "_size", (F.col("_held") + F.coalesce("_seen", F.lit(0))).alias("_known"),
        (F.col("_logs") + F.coalesce("_more", F.lit(0.0))).alias("_words"), "_path",
        F.col("_found.at").alias("_at"), F.col("_found.class").alias("_class"))


def token_classes(batch: pd.DataFrame, kind: np.dtype) -> Iterator[np.ndarray]:
    """The classes of each row's tokens in order, with an end on both sides."""
    for path, at, new in zip(batch["_path"], batch["_at"], batch["_class"]):
        of_token = np.frombuffer(path, kind).astype(np.int64)
        if at is not None:
            of_token[at] = new
        yield np.concatenate(([0], of_token, [0]))


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Log-probability (base 10) of the column ``text`` of every row, by the model and by single words.

    Adds ``n_tokens`` (words and the end), ``n_known`` (those that training
    texts have), ``base_score``, where tokens are independent with smoothed
    frequencies, and ``score``. They replace columns of the same names; other
    columns stay, the text goes.
    """
    return score_paths(class_paths(without_scores(docs), model.words), model)


def fit_and_score(docs: DataFrame, training: str, classes: int = CLASSES, words_held: int = WORDS_HELD) -> tuple[DataFrame, ClassModel]:
    """Fit the model on the rows where the column ``training`` is true, and score all rows as ``score_texts`` does.

    Every text's words are looked up once for both.
    """
    found = classify_words(docs.where(training), classes, words_held)
    paths = store(class_paths(without_scores(docs), found), "lm-classes")
    model = fit_steps(paths.where(training), found, classes)
    return score_paths(paths, model), model


def without_scores(docs: DataFrame) -> DataFrame:
    return docs.drop("n_tokens", "n_known", "base_score", "score")


def score_paths(paths: DataFrame, model: ClassModel) -> DataFrame:
    """The scores of texts whose words have been looked up by ``class_paths``."""
    found, steps, bases = model.words, model.steps, model.bases
    kept = [c for c in paths.columns if c not in ("_size", "_known", "_words", "_path", "_at", "_class")]
    kind = found.of_held.dtype

    def followed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = [steps[path[:-1], path[1:]].sum() - bases[path[1:-1]].sum() for path in token_classes(batch, kind)]
            yield batch.drop(columns=["_path", "_at", "_class"]).assign(_classes=sums)

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in paths.schema if f.name in kept)
    n_tokens = F.col("_size") + 1
    share = float(np.log10(found.tokens + SMOOTHING * (found.types + 1)))
    return paths.mapInPandas(followed, f"{fields}_size long, _known long, _words double, _classes double").select(
        *kept, n_tokens.alias("n_tokens"), (F.col("_known") + int(found.texts > 0)).alias("n_known"),
        (F.col("_words") + float(np.log10(found.texts + SMOOTHING)) - n_tokens * share).alias("base_score"),
        (F.col("_words") + F.col("_classes")).alias("score"))
