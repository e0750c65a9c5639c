"""Token counts of documents in flat token files that have no index.

A flat file is one run of fixed-width token ids in which an end-of-document id
follows each document. It is read in blocks that may end anywhere, so a
document can span many of them. Each block is searched by itself, all its ids
at once; it yields the documents that end in it and what is left over at its
end. A prefix scan over the blocks of a file, one small row each, then hands
each block the tokens and the number of documents that lie before it.

Tokens after a file's last separator form a document without an end, which is
returned with ``ended`` false. A document between two adjacent separators has
no tokens. Blocks of a null or empty content count as no tokens. Blocks without
a file name form a file of their own, a block without a number comes first in
its file, and blocks that repeat a number follow each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.sources.workspace import shared_root


def _separator_places(content: Column, separator: int, width: int) -> Column:
    """Positions of the separator within a block, in tokens."""

    @F.arrow_udf("array<int>")
    def search(blocks: pa.Array) -> pa.Array:
        kind = f"<u{width}"
        found = [np.flatnonzero(np.frombuffer(b.as_buffer() or b"", kind) == separator) if b.is_valid else [] for b in blocks]
        return pa.array(found, pa.list_(pa.int32()))

    return search(content)


def document_tokens(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """Per document: ``file``, ``document`` (its place in the file from 0), ``start``, ``n_tokens`` and ``ended``.

    ``blocks`` has ``file``, ``block`` (its number within the file, in order)
    and ``content``: a whole number of little-endian unsigned ids of ``width`` bytes.
    """
    shared_root(blocks.sparkSession)
    searched = blocks.select(
        "file",
        "block",
        (F.coalesce(F.octet_length("content"), F.lit(0)) / width).cast("bigint").alias("tokens"),
        _separator_places(F.col("content"), separator, width).alias("ends"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    summary = searched.select("row", "file", "block", "tokens", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    earlier = Window.partitionBy("file").orderBy("block", "row").rowsBetween(Window.unboundedPreceding, -1)
    here = Window.partitionBy("file").orderBy("block", "row")
    carried = (
        summary.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
        .withColumn("documents", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumn("open", F.coalesce(F.max(F.col("before") + F.col("last") + 1).over(earlier), F.lit(0)))
        .withColumn("final", F.lead("row").over(here).isNull())
        .select("row", "before", "documents", "open", "final")
    )
    ends = F.transform("ends", lambda e: e + F.col("before"))
    starts = F.concat(F.array("open"), F.transform(ends, lambda e: e + 1))
    total = F.col("before") + F.col("tokens")
    # The last start of a block is carried on; only the file's last block closes it, if it has tokens.
    closed = F.when(F.col("final") & (F.element_at(starts, -1) < total), F.concat(ends, F.array(total))).otherwise(ends)
    spans = F.transform(
        closed,
        lambda end, i: F.struct(
            (F.col("documents") + i).alias("document"),
            F.get(starts, i).alias("start"),
            (end - F.get(starts, i)).alias("n_tokens"),
            (i < F.size("ends")).alias("ended"),
        ),
    )
    return searched.join(carried, "row").select("file", F.inline(spans))
