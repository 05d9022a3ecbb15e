"""Token counts of whole texts without encoding most of their words.

A byte-level BPE tokenizer cuts a text into pre-tokens (a word with the space
before it, a number, punctuation, white space) and merges each on its own.
Which vocabulary strings come out of the merges as one token is proved once
in each worker, before it sees a text; wherever such a string appears as a pre-token it counts as
one, and only the other pre-tokens are merged.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.common import small_batches

MERGED_AT_MOST = 100_000
CHARS_AT_ONCE = 1 << 20

# White space, letters and numbers up to U+024F, as the tokenizers' split pattern sees them.
SPACE = "\\t-\\r \\x85\\xa0"
LETTER = "A-Za-z\\xaa\\xb5\\xba\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\u024f"
NUMBER = "0-9\\xb2\\xb3\\xb9\\xbc-\\xbe"
PRE_TOKEN = re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+"
                       f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Characters for which PRE_TOKEN is exact: Latin scripts and general punctuation.
BEYOND = re.compile("[^\\x00-\\u024f\\u2010-\\u2027\\u2030-\\u205e]")
# A space before a visible character always starts a pre-token, so a text may be cut there.
CUT = re.compile(f" (?=[^{SPACE}\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000])")

# The character that stands for each byte in a byte-level vocabulary: itself where it is visible, else one from U+0100 on.
VISIBLE = {*range(0x21, 0x7f), *range(0xa1, 0xad), *range(0xae, 0x100)}
BYTE_CHARS = {chr(b): chr(0x100 + i) for i, b in enumerate(b for b in range(0x100) if b not in VISIBLE)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def parts(text: str) -> Iterator[str]:
    """The text in pieces of about a million characters that encode on their own."""
    start = 0
    while len(text) - start > CHARS_AT_ONCE and (cut := CUT.search(text, start + CHARS_AT_ONCE)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def is_beyond(text: str) -> bool:
    """Whether a text has characters that only the tokenizer itself can split."""
    return not text.isascii() and BEYOND.search(text) is not None


def is_byte_level(spec: dict) -> bool:
    """Whether a tokenizer's file describes plain byte-level BPE, which merges each pre-token on its own."""
    split = spec.get("pre_tokenizer") or {}
    return (spec["model"]["type"] == "BPE" and split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
            and split.get("use_regex", True) and not spec.get("normalizer") and not spec["model"].get("dropout"))


def merged(model, pre_tokens: list[str]) -> list[list]:
    """The tokens of each pre-token by a byte-level BPE model.

    Asking the model itself spares the tokenizer's work on whole texts, which
    takes several times as long as the merges.
    """
    # No UTF-8 text holds the byte 0xff.
    chars = b"\xff".join(map(str.encode, pre_tokens)).decode("latin-1")
    for char in BYTE_CHARS.keys() & set(chars):
        chars = chars.replace(char, BYTE_CHARS[char])
    return list(map(model.tokenize, chars.split("\xff"))) if pre_tokens else []


def whole_tokens(tokenizer) -> list[str]:
    """Vocabulary strings that are one pre-token and encode alone as one token."""
    strings = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size(with_added_tokens=False))])
    alone = [s for s in strings if s and not BEYOND.search(s) and PRE_TOKEN.fullmatch(s) and PRE_TOKEN.findall(s) == [s]]
    return [s for s, tokens in zip(alone, merged(tokenizer.model, alone)) if len(tokens) == 1]


@lru_cache(maxsize=1)
def load_tokenizer(spec: str):
    """The tokenizer that a file's content describes, for whole texts; a worker keeps one."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TokenCounter:
    """Counts tokens as the tokenizer itself gives them, without begin or end tokens."""

    def __init__(self, spec: str):
        self.tokenizer = load_tokenizer(spec)
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = dict.fromkeys(whole_tokens(self.tokenizer) if is_byte_level(json.loads(spec)) else (), 1)
        self.lengths = dict(self.whole)

    def count(self, text: str) -> int:
        if not self.whole or is_beyond(text) or any(a in text for a in self.added):
            return len(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)
        total = 0
        for part in parts(text):
            found = PRE_TOKEN.findall(part)
            unknown = list(set(found).difference(self.lengths))
            if len(self.lengths) + len(unknown) > len(self.whole) + MERGED_AT_MOST:
                self.lengths = dict(self.whole)
                unknown = list(set(found).difference(self.lengths))
            self.lengths.update(zip(unknown, map(len, merged(self.model, unknown))))
            total += sum(map(self.lengths.__getitem__, found))
        return total


@lru_cache(maxsize=1)
def worker_state(kind: type, spec: str):
    """What a worker keeps between its tasks: one counter or encoder, with the pre-tokens it knows."""
    return kind(spec)


def token_count(spark: SparkSession, text: Column, path: str) -> Column:
    """Number of tokens of ``text`` (null counts as empty) as a column.

    ``path`` is a ``.json`` file of the tokenizers library or a ``.model``
    file of sentencepiece. The shortcut serves byte-level BPE; other kinds
    encode every text in full. The file travels to the executors as a
    broadcast, whose size is that of the vocabulary.
    """
    small_batches(spark)
    if path.endswith(".model"):
        with open(path, "rb") as f:
            model = spark.sparkContext.broadcast(f.read())

        @F.pandas_udf("long")
        def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            import sentencepiece

            processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
            for texts in batches:
                yield pd.Series([len(processor.encode(t or "")) for t in texts], dtype="int64")
        return pieces(text)

    with open(path, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = worker_state(TokenCounter, spec.value)
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")
    return tokens(text)
