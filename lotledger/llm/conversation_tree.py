"""The tree of all beginnings that conversations share.

Conversations that start with the same turns share a path from the root. A node
is a distinct sequence of first turns; its members are the conversations that
start with it. The tree shows what a prefix cache would save, and how a set of
sampled dialogues branches.

Each conversation is laid out in blocks of a few columns, one turn id each, and
one ROLLUP over the columns groups all prefixes within the blocks at once; the
grouping id tells a prefix's length. A block also carries the key of the node
that it continues, so conversations of any length take the same two passes.

A node's key combines the hashes of its turns and their places by exclusive or.
Keys can thus be summed up over the blocks of one conversation in parallel.

A node goes by its smallest member and its depth. The nodes that go by one
conversation are the lower end of its path. What a subtree adds up to is
therefore a sum over its members, less the part of the smallest member's path
that lies above the node: one more ROLLUP, with no walk through the tree.

Null roles and texts count as empty. Turns come by ``turn``, null first; those
with an equal one come in a fixed order that follows from what was said.
Repeated rows are repeated turns. Rows without a conversation id are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.ranking import number_within_groups
from lotledger.sources.workspace import shared_root

#: Turn columns of a block.
COLUMNS = 8
#: Rows of one conversation, at most, that a window adds up.
SPAN = 4096
#: Conversation ids, at most, in one piece of a list.
LISTED = 4096

_TURNS = [f"t{i}" for i in range(COLUMNS)]
#: The two halves of a node's key.
_KEY = ["a", "b"]
_NO_IDS = hashlib.sha256().hexdigest()


def said_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``said``: the role and text of a turn as two hashes, and its characters."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashes = [F.xxhash64(F.lit(i), role, text).alias(half) for i, half in enumerate(_KEY)]
    said = F.struct(*hashes, F.char_length(text).cast("bigint").alias("chars"))
    return turns.where("conv_id is not null").select("conv_id", "turn", said.alias("said"))


def _key_part(half: str, place: Column, said: Column) -> Column:
    """What one turn adds to the keys of the nodes below it."""
    return F.xxhash64(place.cast("bigint"), said[half])


def _with_earlier(
    rows: DataFrame, place: str, values: list[str], total: Callable[[str], Column], combined: Callable[[Column, Column], Column]
) -> DataFrame:
    """Add ``<value>_before``, the total over the conversation's rows at smaller places.

    Spans of places are totalled first, so that a very long conversation is spread over many windows.
    """
    rows = rows.withColumn("span", F.floor(F.col(place) / SPAN))
    here = Window.partitionBy("conv_id", "span").orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv_id", "span").agg(*[total(v).alias(v) for v in values])
    carried = sums.select("conv_id", "span", *[total(v).over(earlier).alias(f"{v}_carried") for v in values])
    both = rows.withColumns({f"{v}_before": total(v).over(here) for v in values}).join(carried, ["conv_id", "span"])
    whole = {
        f"{v}_before": combined(F.coalesce(f"{v}_before", F.lit(0)), F.coalesce(f"{v}_carried", F.lit(0))) for v in values
    }
    return both.withColumns(whole).drop("span", *[f"{v}_carried" for v in values])


def _blocks(said: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's turns in rows of ``COLUMNS``, with the key of the node before; one empty row if it has none."""
    placed = number_within_groups(said, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("said").asc()], name="place")
    parts = [_key_part(half, F.col("place"), F.col("said")).alias(half) for half in _KEY]
    turns = placed.select(
        "conv_id", F.floor((F.col("place") - 1) / COLUMNS).alias("block"), ((F.col("place") - 1) % COLUMNS).alias("i"), "said", *parts
    )
    empty = conversations.select("conv_id", F.lit(0).cast("bigint").alias("block")).where("conv_id is not null")
    blocks = (
        turns.unionByName(empty, allowMissingColumns=True)
        .groupBy("conv_id", "block")
        .agg(
            *[F.max(F.when(F.col("i") == i, F.col("said"))).alias(name) for i, name in enumerate(_TURNS)],
            *[F.coalesce(F.bit_xor(half), F.lit(0)).alias(half) for half in _KEY],
        )
    )
    return _with_earlier(blocks, "block", _KEY, F.bit_xor, lambda x, y: x.bitwiseXOR(y))


def _nodes(blocks: DataFrame, *sums: str) -> DataFrame:
    """Every prefix: its key and its parent's, ``depth``, smallest member, ``n_convs``, characters of its last turn, and ``sums`` over members."""
    columns = ", ".join(_TURNS)
    grouped = blocks.sparkSession.sql(
        f"""
        SELECT block, a_before, b_before, array({columns}) AS path,
               {COLUMNS} - bit_count(grouping_id()) AS size,
               min(conv_id) AS conv_id, count(*) AS n_convs {"".join(f", sum({s}) AS {s}" for s in sums)}
        FROM {{blocks}}
        GROUP BY block, a_before, b_before, ROLLUP({columns})
        """,
        blocks=blocks,
    )
    first = F.col("block") * COLUMNS
    last = F.get("path", F.col("size") - 1)

    def key(half: str, size: Column) -> Column:
        parts = [F.when(i < size, _key_part(half, first + i + 1, F.get("path", F.lit(i)))).otherwise(0) for i in range(COLUMNS)]
        return reduce(Column.bitwiseXOR, parts, F.col(f"{half}_before"))

    # A conversation that ended before a column is no member there, and a block's start is the end of the one before.
    return grouped.where(last.isNotNull() | ((F.col("size") == 0) & (F.col("block") == 0))).select(
        *[key(half, F.col("size")).alias(half) for half in _KEY],
        *[F.when(F.col("size") > 0, key(half, F.col("size") - 1)).alias(f"parent_{half}") for half in _KEY],
        (first + F.col("size")).cast("bigint").alias("depth"),
        "conv_id",
        "n_convs",
        F.coalesce(last["chars"], F.lit(0)).alias("chars"),
        *sums,
    )


def _ends(blocks: DataFrame) -> DataFrame:
    """Per node at which conversations end: the SHA-256 of their ids, ascending, joined by commas."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids"))):
                if node == (a, b):
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*_KEY, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], [*_KEY, "ends_sha256"])

    # The list of a node can hold most conversations, so it is made in pieces and digested as it streams by.
    ended = blocks.groupBy("conv_id").agg(*[F.bit_xor(half).alias(half) for half in _KEY])
    pieces = ended.groupBy(*_KEY, F.floor(F.col("conv_id") / LISTED).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    ordered = pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "piece").select(*_KEY, "ids")
    return ordered.mapInArrow(digested, "a bigint, b bigint, ends_sha256 string")


def prefix_tree(said: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree over turns as :func:`said_turns` gives them, one row per node.

    ``conversations`` lists every ``conv_id`` to count, those without a turn
    included; they are members of the root. A node is named by ``conv_id``,
    its smallest member, and ``depth``. ``parent_conv_id`` is null for the
    root. ``n_convs`` counts members, ``n_children`` children and ``n_leaves``
    the childless nodes of the subtree, the node itself included. ``saved`` adds
    up, over the subtree, the characters that all members but one need not
    process again. ``ends_sha256`` digests the ids of the members that end
    here. An empty table gives no rows.
    """
    shared_root(said.sparkSession)
    ids = said.select("conv_id").unionByName(conversations.select("conv_id")).distinct()
    blocks = _blocks(said, ids).checkpoint()
    own = (F.col("n_convs") - 1) * F.col("chars")

    nodes = _nodes(blocks).checkpoint()
    families = nodes.where("depth > 0").groupBy("parent_a", "parent_b").agg(F.count("*").alias("n_children"))
    families = families.select(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"), "n_children").checkpoint()
    worth = nodes.join(families, _KEY, "left").groupBy("conv_id").agg(
        F.sum(own).alias("saved"), F.count_if(F.col("n_children").isNull()).alias("n_leaves")
    )
    weighted = blocks.join(worth, "conv_id", "left").na.fill(0, ["saved", "n_leaves"])
    summed = _nodes(weighted, "saved", "n_leaves").withColumn("own", own).checkpoint()
    summed = _with_earlier(summed, "depth", ["own"], F.sum, lambda x, y: x + y)
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return (
        summed.join(families, _KEY, "left")
        .join(_ends(blocks), _KEY, "left")
        .join(parents, ["parent_a", "parent_b"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves",
            (F.col("saved") - F.col("own_before")).alias("saved"),
            F.coalesce("ends_sha256", F.lit(_NO_IDS)).alias("ends_sha256"),
        )
    )
