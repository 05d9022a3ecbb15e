"""The prefix trie of conversations: which share their first turns, and how many tokens that saves.

Built as a burst trie (Heinz, Zobel and Williams, "Burst tries: a fast,
efficient data structure for string keys", 2002). Containers hold what is left
of each conversation below a head of the trie. One with too many different
conversations bursts: they move on to containers by their next turn, until all
are small. Then each container is sorted and swept once, which gives its nodes.
Copies of a conversation count as one in a container, so even a conversation
that most of the table repeats bursts nothing.

A turn is known by a 128-bit digest of its role and text, and a head by those of
its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.common import store

# Different conversations that one container holds at most.
CONTAINER = 10_000
ID_BYTES = 16
# Conversations of up to so many neighbouring ids are joined to one piece before they are hashed.
PIECE_BITS = 12

NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "end_conv_id long")
# A container's topmost node also tells its head, from which its ancestors follow.
SWEPT = f"{NODE}, head binary, tokens long"
NODE_COLUMNS = [c.split()[0] for c in NODE.split(", ")]


def conversation_turns(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """``conv_id, ids, tokens`` of every conversation: the digests of its turns in a row, and the size of each text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", digest.alias("id"), F.length(text).alias("tokens"))
    every = turns.select("conv_id") if ids is None else turns.select("conv_id").union(ids.select("conv_id"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return store(every.where("conv_id IS NOT NULL").distinct().join(ordered, "conv_id", "left").select(
        "conv_id", F.coalesce(F.unhex(F.array_join("turns.id", "")), F.lit(b"")).alias("ids"),
        F.coalesce("turns.tokens", F.array().cast("array<int>")).alias("tokens")), "trie-conversations")


def first_turns(ids: str, n: Column) -> Column:
    """The digests of the first ``n`` turns of a conversation, which name a head of the trie."""
    return F.substring(ids, F.lit(1), n * ID_BYTES)


def burst(distinct: DataFrame, container: int) -> tuple[DataFrame, DataFrame]:
    """Add the ``head`` of the container that each of the ``distinct`` conversations is in.

    Also returns ``burst, tokens`` of the heads whose containers burst. Each had
    more than ``container`` conversations, so there are few, and they are broadcast.
    """
    spark = distinct.sparkSession
    settled, heads, level = [], [spark.createDataFrame([], "burst binary, tokens int")], 0
    rows = distinct
    while True:
        rows = store(rows.withColumn("head", first_turns("ids", F.lit(level))), "trie-containers")
        last = F.coalesce(F.get("tokens", F.lit(level - 1)), F.lit(0)) if level else F.lit(0)
        sizes = rows.groupBy(F.col("head").alias("burst")).agg(F.count(F.lit(1)).alias("n"), F.max(last).alias("tokens"))
        large = store(sizes.where(F.col("n") > container).drop("n"), "trie-heads")
        if large.isEmpty():
            break
        heads.append(large)
        is_large = F.col("head") == F.col("burst")
        settled.append(rows.join(F.broadcast(large), is_large, "left_anti"))
        inside = rows.join(F.broadcast(large), is_large, "left_semi")
        # Conversations that end at the head stay there.
        settled.append(inside.where(F.octet_length("ids") == level * ID_BYTES))
        rows = inside.where(F.octet_length("ids") > level * ID_BYTES).drop("head")
        level += 1
    return reduce(DataFrame.unionByName, settled, rows), store(reduce(DataFrame.union, heads), "trie-burst")


@dataclass
class Node:
    """An open node of the sweep; ``closed`` are its finished children, which still lack its smallest conversation."""
    depth: int
    turn: bytes
    tokens: int
    conv: int | None = None
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    end: int | None = None
    closed: list = field(default_factory=list)

    def add(self, conv: int, convs: int) -> None:
        self.conv = conv if self.conv is None else min(self.conv, conv)
        self.convs += convs

    def finish(self) -> tuple:
        """The node's numbers without its parent's conversation."""
        self.leaves += not self.children
        self.saved += (self.convs - 1) * self.tokens
        return self.conv, self.depth, self.convs, self.children, self.leaves, self.saved, self.end


def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn sorted containers into nodes. A node is passed on once its parent is finished too."""
    path: list[Node] = []
    head = None
    out: list[tuple] = []

    def close(depth: int) -> None:
        """Finish the open nodes below ``depth``."""
        while path and path[-1].depth > depth:
            node = path.pop()
            done = node.finish()
            out.extend((conv, d, node.conv, *rest, None, None) for conv, d, *rest in node.closed)
            if path:
                parent = path[-1]
                parent.children += 1
                parent.leaves += node.leaves
                parent.saved += node.saved
                parent.closed.append(done)
            else:
                conv, d, *rest = done
                out.append((conv, d, None, *rest, head, node.tokens))

    columns = [f.split()[0] for f in SWEPT.split(", ")]
    for batch in batches:
        for of, ids, tokens, conv, convs in zip(batch["head"], batch["ids"], batch["tokens"], batch["conv_id"].tolist(), batch["n"].tolist()):
            top = len(of) // ID_BYTES
            if of != head:
                close(-1)
                head = of
                path.append(Node(top, of[-ID_BYTES:], int(tokens[top - 1]) if top else 0))
            turns = [ids[i:i + ID_BYTES] for i in range(len(of), len(ids), ID_BYTES)]
            shared = 0
            while shared < len(turns) and shared + 1 < len(path) and path[shared + 1].turn == turns[shared]:
                shared += 1
            close(top + shared)
            path += [Node(top + i + 1, turns[i], int(tokens[top + i])) for i in range(shared, len(turns))]
            for node in path:
                node.add(conv, convs)
            path[-1].end = conv
        yield pd.DataFrame(out, columns=columns).astype(object).where(lambda d: d.notna(), None)
        out.clear()
    close(-1)
    yield pd.DataFrame(out, columns=columns).astype(object).where(lambda d: d.notna(), None)


def head_nodes(tops: DataFrame, heads: DataFrame) -> DataFrame:
    """The nodes at the heads of the trie: those on top of containers, and those whose containers burst.

    A conversation that ends at a burst head has a container of its own there, which is part of the head's node.
    """
    def upwards(digests: str) -> Column:
        """A head and all heads above it."""
        turns = F.floor(F.octet_length(digests) / ID_BYTES).cast("int")
        return F.explode(F.transform(F.sequence(F.lit(0), turns), lambda n: first_turns(digests, n)))

    known = F.broadcast(heads)
    tops = tops.drop("tokens").join(F.broadcast(heads.select(F.col("burst").alias("ended"))), F.col("head") == F.col("ended"), "left")
    whole = F.col("ended").isNull()

    def if_whole(column: str) -> Column:
        return F.sum(F.when(whole, F.col(column)).otherwise(0)).alias(column)

    def is_child(head: str, over: str) -> Column:
        return F.octet_length(head) == F.octet_length(over) + ID_BYTES

    sums = store(tops.withColumn("over", upwards("head")).join(known, F.col("over") == F.col("burst")).groupBy("burst", "tokens").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count_if(whole & is_child("head", "burst")).alias("n_children"),
        if_whole("n_leaves"), if_whole("saved_tokens"), F.max(F.when(F.col("head") == F.col("burst"), F.col("end_conv_id"))).alias("end_conv_id")),
        "trie-sums")
    more = (sums.withColumn("over", upwards("burst")).groupBy("over").agg(
        F.sum((F.col("n_convs") - 1) * F.col("tokens")).alias("more_saved"), F.count_if(is_child("burst", "over")).alias("more_children")))
    burst_nodes = sums.join(more, F.col("burst") == F.col("over")).select(
        F.col("burst").alias("head"), "conv_id", "n_convs", (F.col("n_children") + F.col("more_children")).alias("n_children"), "n_leaves",
        (F.col("saved_tokens") + F.col("more_saved")).alias("saved_tokens"), "end_conv_id")
    nodes = tops.where(whole).select(*burst_nodes.columns).union(burst_nodes)
    depth = F.floor(F.octet_length("head") / ID_BYTES).cast("int")
    parents = sums.select(F.col("burst").alias("over"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.withColumns({"depth": depth, "above": F.when(depth > 0, first_turns("head", depth - 1))}).join(
        F.broadcast(parents), F.col("above") == F.col("over"), "left").select(*NODE_COLUMNS)


def build_trie(turns: DataFrame, ids: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """One row for each node of the prefix trie of the conversations in ``turns`` (``conv_id, turn, role, text``).

    A node at ``depth`` d stands for the first d turns that its ``n_convs``
    conversations share; the root has none. It is named by ``conv_id``, the
    smallest of them, and by its depth. ``n_leaves`` counts the nodes without
    children in its subtree, itself included. ``saved_tokens`` sums over the
    subtree what a cache of prefixes spares: a node's last text, in characters,
    for all its conversations but one. ``end_conv_id`` is the smallest
    conversation that has no further turns, or null.

    Turns are ordered by ``turn``, null first; equal numbers by digest. Null roles
    and texts are read as empty. ``ids`` names further conversations in a
    column ``conv_id``, such as those without turns; rows without an id are
    left out. Each conversation's digests make up one row, texts don't.
    ``container`` bounds the memory of a task and changes no result.
    """
    return trie_nodes(conversation_turns(turns, ids), container)


def trie_nodes(conversations: DataFrame, container: int = CONTAINER) -> DataFrame:
    """The trie of what ``conversation_turns`` returns."""
    distinct = conversations.groupBy("ids").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"), F.any_value("tokens").alias("tokens"))
    rows, heads = burst(distinct, container)
    swept = store(rows.repartition("head").sortWithinPartitions("head", "ids").mapInPandas(sweep, SWEPT), "trie-nodes")
    return swept.where("head IS NULL").select(*NODE_COLUMNS).union(head_nodes(swept.where("head IS NOT NULL"), heads))


def end_digests(conversations: DataFrame) -> DataFrame:
    """``end_conv_id, ends_sha256``: a digest of the ids of all equal conversations, in order, joined by commas.

    The ids are joined piece by piece first, so that few rows are left of a conversation with very many copies.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = first = sha = None
        for batch in batches:
            out = []
            for ids, low, piece in zip(batch["ids"], batch["low"].tolist(), batch["piece"]):
                if ids != current:
                    if sha:
                        out.append((first, sha.hexdigest()))
                    current, first, sha = ids, low, hashlib.sha256(piece.encode())
                else:
                    sha.update(b"," + piece.encode())
            yield pd.DataFrame(out, columns=["end_conv_id", "ends_sha256"])
        if sha:
            yield pd.DataFrame([(first, sha.hexdigest())], columns=["end_conv_id", "ends_sha256"])

    pieces = conversations.groupBy("ids", F.shiftright("conv_id", PIECE_BITS)).agg(
        F.min("conv_id").alias("low"), F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("piece"))
    return pieces.select("ids", "low", "piece").repartition("ids").sortWithinPartitions("ids", "low").mapInPandas(
        digests, "end_conv_id long, ends_sha256 string")


def conversation_nodes(turns: DataFrame, ids: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """``build_trie`` with a digest of the conversations that end at each node instead of the smallest of them."""
    conversations = conversation_turns(turns, ids)
    nodes = store(trie_nodes(conversations, container), "trie")
    # Nodes where none ends would all meet under one key.
    inner = nodes.where("end_conv_id IS NULL").withColumn("ends_sha256", F.sha2(F.lit(b""), 256))
    ends = nodes.where("end_conv_id IS NOT NULL").join(end_digests(conversations), "end_conv_id").select(*inner.columns)
    return inner.union(ends).drop("end_conv_id")
