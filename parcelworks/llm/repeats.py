"""Remove passages that an earlier document already has.

A passage repeats where a window of consecutive words also starts in a
document with a smaller id. To compare windows without sending each on its
own, documents are cut as genome assemblers cut reads into super-k-mers (Li
and others, "MSPKmerCounter", 2015): every window belongs to the bucket of its
minimiser, the smallest hash of the few-word grams in it, and neighbouring
windows with one minimiser travel to their bucket as one string. There they
arrive sorted by document, so the first document seen with a window is the
smallest one that has it.

Three things keep the traffic small, and none changes a result:

- buckets are counted first, and strings travel only if a filter of fixed size
  says that their bucket may get another one;
- a task that meets a string several times sends it for the smallest document
  alone, as the others repeat it for certain;
- windows of overfull buckets go to buckets of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.common import small_batches, store

WINDOW_WORDS = 13
GRAM_WORDS = 3
# Windows that one string covers at most.
WINDOWS_A_STRING = 64
# Strings of a bucket beyond which its windows are dealt out one by one.
FULL_BUCKET = 300_000
# The filter has a bit for each value of a bucket's first bits, sent to the driver in pages.
FILTER_BITS = 26
PAGE_BITS = 18
# Bytes of strings that a task compares among themselves before it sends them.
BYTES_AT_ONCE = 32 << 20
# A missing id counts as the largest.
NO_ID = (1 << 63) - 1

ODD = np.random.default_rng(13).integers(1 << 62, 1 << 63, 64, np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit sums over all bits."""
    x = (x ^ x >> np.uint64(32)) * ODD[-1]
    return (x ^ x >> np.uint64(29)) * ODD[-2]


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each position on."""
    n = len(words) - size + 1
    return mixed(sum(words[i:i + n] * ODD[i % 60] for i in range(size)))


def lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive values."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def window_buckets(words: list[bytes], size: int, full: np.ndarray) -> np.ndarray:
    """The bucket of each window; windows of ``full`` buckets have one by all their words."""
    if len(words) < size:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    gram = min(GRAM_WORDS, size)
    buckets = lowest(gram_hashes(hashes, gram), size - gram + 1).view(np.int64)
    if len(full):
        buckets = np.where(np.isin(buckets, full), gram_hashes(hashes, size).view(np.int64), buckets)
    return buckets


def string_starts(buckets: np.ndarray) -> np.ndarray:
    """The first window of each string: where the bucket changes, and every few windows of one bucket."""
    at = np.arange(len(buckets))
    changes = np.flatnonzero(np.diff(buckets, prepend=~buckets[:1]))
    since = at - np.repeat(changes, np.diff(changes, append=len(buckets)))
    return at[since % WINDOWS_A_STRING == 0]


def split_words(text: str | None) -> list[bytes]:
    return text.encode().split() if text else []


def shared_buckets(texts: DataFrame, size: int) -> DataFrame:
    """``bucket, n`` of the buckets that get more than one string."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.empty(0, np.int64)
        for batch in batches:
            found = [none]
            for text in batch["text"]:
                buckets = window_buckets(split_words(text), size, none)
                found.append(buckets[string_starts(buckets)])
            bucket, n = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"bucket": bucket, "n": n})

    counts = texts.select("text").mapInPandas(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    return store(counts.where("n > 1"), "repeats-buckets")


def bucket_filter(shared: DataFrame) -> np.ndarray:
    """One bit for each value of a bucket's first bits: whether a shared bucket starts with it."""
    def page(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << PAGE_BITS, np.uint8)
        bits[rows["slot"].to_numpy() & ((1 << PAGE_BITS) - 1)] = 1
        return pd.DataFrame({"page": [rows["slot"].iloc[0] >> PAGE_BITS], "bits": [np.packbits(bits).tobytes()]})

    slots = shared.select(F.shiftrightunsigned("bucket", 64 - FILTER_BITS).alias("slot")).distinct()
    pages = np.zeros((1 << FILTER_BITS - PAGE_BITS, 1 << PAGE_BITS - 3), np.uint8)
    for at, bits in slots.groupBy(F.shiftright("slot", PAGE_BITS)).applyInPandas(page, "page long, bits binary").toLocalIterator():
        pages[at] = np.frombuffer(bits, np.uint8)
    return pages.reshape(-1)


def may_be_shared(bits: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    slots = buckets.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (bits[slots >> np.uint64(3)] >> (np.uint64(7) - slots % np.uint64(8)).astype(np.uint8) & 1).astype(bool)


SPAN = "id long, text_hash long, start int, stop int"
COLUMNS = ["bucket", "id", "text_hash", "start", "stop", "words"]


class Strings:
    """The strings of one task, each for the smallest document that has it.

    ``known`` lists the word ranges of other documents that repeat them.
    """

    def __init__(self):
        self.held: dict[bytes, tuple[int, list]] = {}
        self.known: list[tuple] = []
        self.size = 0

    def add(self, words: bytes, doc: int, place: tuple) -> None:
        first, places = self.held.get(words, (doc, None))
        if places is None:
            self.held[words] = doc, [place]
            self.size += len(words)
        elif doc == first:
            places.append(place)
        elif doc > first:
            self.known.append((doc, place))
        else:
            self.known += [(first, p) for p in places]
            self.held[words] = doc, [place]

    def rows(self) -> pd.DataFrame:
        # Known ranges need no bucket; they are dealt out evenly.
        rows = [(hash(place), doc, *place[1:], None) for doc, place in self.known]
        rows += [(place[0], doc, *place[1:], words) for words, (doc, places) in self.held.items() for place in places]
        self.__init__()
        return pd.DataFrame(rows, columns=COLUMNS)


def travelling_strings(texts: DataFrame, size: int, bits: np.ndarray, full: np.ndarray) -> DataFrame:
    """The strings that may meet another in their bucket, and the ranges already known to repeat (without words)."""
    shared = texts.sparkSession.sparkContext.broadcast((bits, full))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, full = shared.value
        none = np.empty(0, np.int64)
        strings = Strings()
        for batch in batches:
            for doc, text_hash, text in zip(batch["id"].tolist(), batch["text_hash"].tolist(), batch["text"]):
                words = split_words(text)
                buckets = window_buckets(words, size, none)
                wanted = may_be_shared(bits, buckets)
                if not wanted.any():
                    continue
                if len(full):
                    buckets = window_buckets(words, size, full)
                joined = b" ".join(words)
                ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
                starts = string_starts(buckets)
                stops = np.append(starts[1:], len(buckets)) + size - 1
                starts, stops = starts[wanted[starts]], stops[wanted[starts]]
                begins = np.where(starts > 0, ends[starts - 1], 0)
                for bucket, start, stop, a, b in zip(buckets[starts].tolist(), starts.tolist(), stops.tolist(),
                                                     begins.tolist(), (ends[stops - 1] - 1).tolist()):
                    strings.add(joined[a:b], doc, (bucket, text_hash, start, stop))
                if strings.size > BYTES_AT_ONCE or len(strings.known) > 1 << 18:
                    yield strings.rows()
        yield strings.rows()

    return texts.mapInPandas(cut, f"bucket long, {SPAN}, words binary")


def repeated_ranges(strings: DataFrame, size: int) -> DataFrame:
    """``id, text_hash, start, stop`` of the word ranges whose windows a smaller document has too."""
    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, first_with = None, {}
        for batch in batches:
            known = batch["words"].isna()
            out = list(batch.loc[known, COLUMNS[1:-1]].itertuples(index=False, name=None))
            for bucket, doc, text_hash, start, stop, words in batch[~known].itertuples(index=False, name=None):
                if bucket != current:
                    current, first_with = bucket, {}
                parts = words.split(b" ")
                repeats = [first_with.setdefault(b" ".join(parts[i:i + size]), doc) < doc for i in range(stop - start - size + 1)]
                if all(repeats):
                    out.append((doc, text_hash, start, stop))
                elif any(repeats):
                    out += [(doc, text_hash, start + i, start + i + size) for i, r in enumerate(repeats) if r]
            yield pd.DataFrame(out, columns=COLUMNS[1:-1])

    return strings.repartition("bucket").sortWithinPartitions("bucket", "id").mapInPandas(compared, SPAN)


def without_ranges(text: Column, starts: Column, stops: Column) -> Column:
    """The text's words outside the ranges, joined by single spaces, with the counts of all words and of those removed."""
    @F.pandas_udf("n_words long, n_removed long, kept string")
    def kept(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts, stops in zip(*batch):
                words = split_words(text)
                n = len(words)
                if starts is not None:
                    change = np.bincount(starts, minlength=n + 1) - np.bincount(stops, minlength=n + 1)
                    words = [words[i] for i in np.flatnonzero(change.cumsum()[:n] == 0).tolist()]
                rows.append((n, n - len(words), b" ".join(words).decode()))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
    return kept(text, starts, stops)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window_words: int = WINDOW_WORDS, full_bucket: int = FULL_BUCKET) -> DataFrame:
    """``docs`` with every passage removed that a document with a smaller id has too.

    A word goes if it stands in a window of ``window_words`` words that also
    starts in a document with a smaller id; windows are judged on the texts as
    given. Words are separated by ASCII white space. Adds ``n_words``,
    ``n_removed`` and ``kept``, the words left, joined by single spaces; they
    replace columns of the same names. Null, empty and shorter texts lose
    nothing. Rows that share an id don't repeat each other, and rows without one
    come after all others. ``full_bucket`` bounds the memory of a task and
    changes no result.
    """
    small_batches(docs.sparkSession)
    doc, text_hash = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)), F.xxhash64(text_col)
    texts = docs.select(doc.alias("id"), text_hash.alias("text_hash"), F.col(text_col).alias("text"))
    shared = shared_buckets(texts, window_words)
    full = np.array([r[0] for r in shared.where(F.col("n") > full_bucket).select("bucket").toLocalIterator()], np.int64)
    strings = travelling_strings(texts, window_words, bucket_filter(shared), full)
    ranges = store(repeated_ranges(strings, window_words), "repeats-ranges")
    of_doc = ranges.groupBy("id", "text_hash").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    rest = [c for c in docs.columns if c not in ("n_words", "n_removed", "kept") or c == text_col]
    found = docs.select(F.struct(*rest).alias("_doc"), doc.alias("_id"), text_hash.alias("_hash")).join(
        of_doc, (F.col("_id") == F.col("id")) & (F.col("_hash") == F.col("text_hash")), "left")
    cleaned = found.select("_doc", without_ranges(F.col("_doc").getField(text_col), F.col("starts"), F.col("stops")).alias("_new"))
    return cleaned.select(*[F.col("_doc").getField(c).alias(c) for c in rest], "_new.n_words", "_new.n_removed", "_new.kept")
