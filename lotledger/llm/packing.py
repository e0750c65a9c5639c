"""Packing token sequences of fixed capacity by best-fit decreasing, with proven bounds.

Items are dealt evenly over groups, and each group is packed by itself:
longest item first, into the fullest bin that still takes it. Dual feasible
functions give a number of bins that no packing of the same items can go
below. A group that meets its bound is done. The others, and the least full
bins of all, exchange their items: these are dealt out anew, over fewer groups,
and packed again. A new packing replaces the old one only if it takes fewer
bins; the exchange ends when it saves none or all items lie in one group.

A group holds a bounded number of items and only their lengths, so the work
spreads over the cluster whatever the size of the table.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.bpe import packed_token_ids
from lotledger.sources.workspace import shared_root

#: Items packed together in one task.
GROUP_ITEMS = 50_000


def bins_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the number of bins: the best of a family of dual feasible functions.

    For a threshold t, items over capacity - t count as a whole bin, items
    under t as nothing, and the rest by their length.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number, tokens = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(1, capacity // 2 + 1)
    whole = number[-1] - number[capacity - t]
    between = tokens[capacity - t] - tokens[t - 1]
    best = np.max(whole + -(-between // capacity), initial=0)
    return int(max(best, -(-tokens[-1] // capacity)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item, bins numbered from 0."""
    bins = np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room for r more tokens
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            chosen, room, opened = opened, capacity, opened + 1
        bins[i] = chosen
        if left := room - length:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return bins


def token_pieces(
    docs: DataFrame, vocabulary_json: str, capacity: int, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's tokens and ``end_id``, cut into pieces of ``capacity`` tokens where longer.

    Returns the id, ``piece`` from 0, ``start`` (tokens before it), ``length``
    and ``tokens``: the piece's ids as little-endian unsigned 32-bit integers.
    A null or empty text is one piece that holds only the end.
    """
    end = F.lit(end_id.to_bytes(4, "little"))
    encoded = docs.select(
        F.col(id_column), F.concat(packed_token_ids(F.col(text_column), vocabulary_json), end).alias("all")
    )
    starts = F.sequence(F.lit(0), (F.octet_length("all") / 4 - 1).cast("int"), F.lit(capacity))
    cut = F.transform(
        starts,
        lambda s: F.struct(
            (s / capacity).cast("int").alias("piece"),
            s.cast("bigint").alias("start"),
            F.substr(F.col("all"), s * 4 + 1, F.lit(4 * capacity)).alias("tokens"),
        ),
    )
    return encoded.select(id_column, F.inline(cut)).select(
        id_column, "piece", "start", (F.octet_length("tokens") / 4).cast("bigint").alias("length"), "tokens"
    )


def _packed_groups(items: DataFrame, groups: int, first_group: int, capacity: int) -> DataFrame:
    """Pack each group; ``_open`` marks the items that it gives up for exchange."""
    names = [c for c in items.columns if c not in ("sequence_id", "offset", "_open")]
    kinds = dict(items.dtypes)
    columns = ", ".join(f"`{n}` {kinds[n]}" for n in names)

    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy().astype(np.int64)
        bins = best_fit_decreasing(lengths, capacity)
        full = np.bincount(bins, lengths).astype(np.int64)
        proven = len(full) == bins_needed(lengths, capacity)
        given_up = np.arange(len(full)) == np.argmin(full) if proven else full < capacity
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        heads = np.searchsorted(bins[order], np.arange(len(full)))
        offsets = np.empty(len(bins), np.int64)
        offsets[order] = before - before[heads][bins[order]]
        group = table["_group"][0].as_py()
        return (
            table.select(names)
            .append_column("sequence_id", pa.array((group << 32) + bins))
            .append_column("offset", pa.array(offsets))
            .append_column("_open", pa.array(given_up[bins] & (full[bins] < capacity)))
        )

    dealt = items.select(*names, (F.monotonically_increasing_id() % groups + first_group).alias("_group"))
    return dealt.groupBy("_group").applyInArrow(pack, f"{columns}, sequence_id bigint, offset bigint, _open boolean")


def _bins(items: DataFrame) -> tuple[int, int, int]:
    """Items, their bins and their tokens."""
    row = items.groupBy("sequence_id").agg(F.count("*").alias("items"), F.sum("length").alias("tokens"))
    row = row.agg(F.sum("items"), F.count("*"), F.sum("tokens")).first()
    return row[0] or 0, row[1], row[2] or 0


def packed(items: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, an item's place in its sequence, to items of a given ``length``.

    Lengths lie between 1 and ``capacity``; anything else, null included, is an error.
    The other columns travel with their item from task to task, so they should be small.
    """
    shared_root(items.sparkSession)
    valid = F.col("length").between(1, capacity)
    items = items.withColumn(
        "length", F.when(valid, F.col("length")).otherwise(F.raise_error(F.lit(f"a length is not from 1 to {capacity}")))
    ).checkpoint()
    groups = max(1, math.ceil(items.count() / GROUP_ITEMS))
    done = _packed_groups(items, groups, 0, capacity).checkpoint()
    used = groups
    while groups > 1:
        exchanged = done.where("_open").checkpoint()
        number, bins, tokens = _bins(exchanged)
        if bins <= math.ceil(tokens / capacity):
            break
        groups = min(groups - 1, math.ceil(number / GROUP_ITEMS))
        again = _packed_groups(exchanged, groups, used, capacity).checkpoint()
        used += groups
        if _bins(again)[1] >= bins:
            break
        done = done.where("not _open").unionByName(again).checkpoint()
    return done.drop("_open")
