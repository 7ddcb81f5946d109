"""The trie of all conversations that start alike, built by cutting them at half depth again and again."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.mixing import WORD
from tarmac.sources.tables import stored

# Nodes are named by the first 128 bits of a SHA-256; this is the name of the node above all first turns.
ROOT = bytes(16)


def _digest(data: Column) -> Column:
    return F.unhex(F.substring(F.sha2(data, 256), 1, 32))


def gathered(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
             text_col: str = "text") -> DataFrame:
    """One row per conversation: ``id_col`` and ``turns``, an array of ``role`` and ``text``.

    Turns follow by number, nulls first; ties by role, then text.  Null roles
    and texts count as empty, and repeated rows stay repeated turns.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    return rows.groupBy(id_col).agg(turns.alias("turns"))


def _keyed(chats: DataFrame, id_col: str) -> DataFrame:
    """Replace each turn by a digest of its role and text and the number of words in the text."""
    def keyed(t: Column) -> Column:
        role, text = F.coalesce(t.role, F.lit("")), F.coalesce(t.text, F.lit(""))
        return F.struct(_digest(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("key"),
                        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))

    return chats.select(F.col(id_col).cast("bigint").alias("id"), F.transform("turns", keyed).alias("turns"))


def _cut(pieces: DataFrame, half: int) -> DataFrame:
    """Cut all sequences after ``half`` turns, and name the place of each cut.

    What lies above goes on as a piece of its old root's trie, what lies below
    as one of a new trie whose root is the place of the cut.  Equal pieces of
    a trie become one.
    """
    above = F.slice("turns", 1, half)
    keys = F.array_join(F.transform(above, lambda t: t.key), "").cast("binary")
    place = F.when(F.size("turns") >= half, _digest(F.concat("root", keys)))
    rows = pieces.withColumn("place", place)
    deeper = F.size("turns") > half

    def piece(root: Column, at: Column, turns: Column, end: Column, last: Column) -> Column:
        return F.struct(root.alias("root"), at.alias("at"), turns.alias("turns"), end.alias("end"), last.alias("last"))

    upper = piece(F.col("root"), F.col("at"), above, F.col("place"), F.when(~deeper, F.col("last")))
    lower = piece(F.col("place"), F.col("at") + half, F.slice("turns", half + 1, half), F.col("end"), F.col("last"))
    both = rows.select(F.explode(F.when(deeper, F.array(upper, lower)).otherwise(F.array(upper))).alias("p"), "n", "low")
    return both.groupBy("p.root", "p.at", "p.turns", "p.end").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.min("p.last").alias("last"))


def _ends(chats: DataFrame) -> DataFrame:
    """Per distinct conversation, the smallest id and the SHA-256 of all ids in ascending order, joined by commas.

    Ids are sorted over all tasks, so that copies of one conversation spread
    over many; what reads them in order keeps one hash and no list.
    """
    keys = F.array_join(F.transform("turns", lambda t: t.key), "").cast("binary")
    rows = chats.select(_digest(keys).alias("chat"), "id").repartitionByRange("chat", "id").sortWithinPartitions("chat", "id")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            runs: dict[bytes, list[int]] = {}
            for chat, i in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                runs.setdefault(chat, []).append(i)
            if runs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(runs), pa.binary()), pa.array([batch.column(2)[0].as_py()] * len(runs), pa.int32()),
                     pa.array([number] * len(runs), pa.int32()), pa.array([ids[0] for ids in runs.values()], pa.int64()),
                     pa.array([",".join(map(str, ids)) for ids in runs.values()], pa.string())],
                    ["chat", "part", "number", "first", "ids"])
            number += 1

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_chat, first, state = None, None, None
        for batch in batches:
            done = []
            for chat, low, ids in zip(*(batch.column(c).to_pylist() for c in ("chat", "first", "ids")), strict=True):
                if chat == open_chat:
                    state.update(b"," + ids.encode())
                    continue
                if open_chat is not None:
                    done.append((first, state.hexdigest()))
                open_chat, first, state = chat, low, hashlib.sha256(ids.encode())
            yield _two_columns(done)
        if open_chat is not None:
            yield _two_columns([(first, state.hexdigest())])

    def _two_columns(rows: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                          ["first", "ends_sha256"])

    pieces = rows.withColumn("part", F.spark_partition_id()).mapInArrow(
        joined, "chat binary, part int, number int, first bigint, ids string")
    return pieces.repartition("chat").sortWithinPartitions("chat", "part", "number").mapInArrow(
        digested, "first bigint, ends_sha256 string")


SUMS = ("leaves", "saved")


def _grafted(totals: DataFrame, links: DataFrame, below: DataFrame, name: str) -> DataFrame:
    """Add to the totals of each link's upper node those of its lower one."""
    added = links.join(below.withColumnRenamed("node", "end"), "end").select(F.col("root").alias("node"), "at", *SUMS)
    return stored(totals.select("node", "at", *SUMS).unionByName(added).groupBy("node", "at").agg(
        *(F.sum(s).alias(s) for s in SUMS)), name)


def _subtree_totals(nodes: DataFrame, links: dict[int, DataFrame]) -> DataFrame:
    """Sum ``leaves`` and ``saved`` over the subtree of every node, in two passes over the cuts.

    ``links[h]`` joins places that are ``h`` turns apart and at multiples of
    ``h``.  The first pass goes from short links to long ones: the total of
    each lower trie goes to its root, which then holds the total of all turns
    down to the next longer cut.  The second goes back and adds what lies
    below that cut.  Each step reads half as many nodes as the one before.
    """
    now, waiting = nodes.select("node", F.col("depth").alias("at"), *SUMS), {}
    for half, link in sorted(links.items()):
        odd = F.col("at") % (2 * half) != 0
        waiting[half] = now.where(odd)
        now = _grafted(now.where(~odd), link.where(~odd), now.where(odd).drop("at"), "grafts")
    done = now
    for half, link in sorted(links.items(), reverse=True):
        odd = F.col("at") % (2 * half) != 0
        done = done.unionByName(_grafted(waiting[half], link.where(odd), done.drop("at"), "grafts"))
    return done.drop("at")


def prefix_trie(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Every distinct beginning of the conversations in ``chats``, and what sharing it would save.

    ``chats`` has ``id_col``, unique, and ``turns``, an array of ``role`` and
    ``text`` (nulls count as empty; it may be empty, but not null).  Returns per
    node of the trie ``conv_id`` (the smallest of its members, the
    conversations that start with it), ``depth`` in turns, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (in its subtree),
    ``saved_tokens`` (over its subtree, words of each node's turn times its
    members beyond the first) and ``ends_sha256`` over the ids of conversations
    that end there.  The root has depth 0; without conversations there is none.

    Sequences are cut at half depth.  The place of each cut is named, the tries
    above and below are cut in the same way, all at once, until every piece is
    one turn.  So a conversation of n turns takes log n shuffles, and copies
    become one row in the first.  Totals return upwards along the same cuts.
    Only digests of turns are shuffled, but those of one conversation lie in one row.
    """
    keyed = stored(_keyed(chats, id_col), "turns")
    distinct = keyed.groupBy("turns").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("low"))
    root = F.lit(ROOT)
    pieces = stored(distinct.select(root.alias("root"), F.lit(0).cast("bigint").alias("at"), "turns",
                                    F.lit(None).cast("binary").alias("end"), F.col("low").alias("last"), "n", "low"), "pieces")
    longest = pieces.agg(F.max(F.size("turns"))).first()[0]
    top = pieces.groupBy().agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.min(F.when(F.size("turns") == 0, F.col("last"))).alias("last"))
    top = top.where("n > 0").select(root.alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("bigint").alias("depth"),
                                    F.lit(0).cast("bigint").alias("words"), "n", "low", "last")
    pieces, links = pieces.where(F.size("turns") > 0), {}
    half = 1 << (longest or 1).bit_length() - 1
    while half:
        pieces = stored(_cut(pieces, half), "pieces")
        links[half] = pieces.where(F.size("turns") == half).select("root", "at", "end")
        half //= 2
    nodes = pieces.select(F.col("end").alias("node"), F.col("root").alias("parent"), (F.col("at") + 1).alias("depth"),
                          F.col("turns")[0].words.alias("words"), "n", "low", "last").unionByName(top)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("children"))
    nodes = stored(nodes.join(children, "node", "left").withColumns({
        "children": F.coalesce("children", F.lit(0)), "leaves": F.col("children").isNull().cast("bigint"),
        "saved": (F.col("n") - 1) * F.col("words")}), "nodes")
    totals = _subtree_totals(nodes, links)
    parents = nodes.select(F.col("node").alias("parent"), F.col("low").alias("parent_low"))
    return (nodes.drop(*SUMS).join(totals, "node").join(_ends(keyed), F.col("last") == F.col("first"), "left")
            .join(parents, "parent", "left").select(
                F.col("low").alias("conv_id"), "depth", F.col("parent_low").alias("parent_conv_id"), F.col("n").alias("n_convs"),
                F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
