"""Balanced shards: whole, contiguous, gapless and nearly equal."""

from __future__ import annotations

import zlib

from lotledger.llm.shards import balanced_shards


def test_shards_are_contiguous_gapless_and_nearly_equal(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = sorted(balanced_shards(docs, 16).collect(), key=lambda r: r.doc_id)
    texts = {r.doc_id: (r.text or "").encode() for r in docs.select("doc_id", "text").collect()}
    assert [r.doc_id for r in rows] == sorted(texts)
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in rows)
    assert [(r.shard, r.slot) for r in rows] == sorted((r.shard, r.slot) for r in rows)
    sizes = [0] * 16
    for r in rows:
        sizes[r.shard] += r.size
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)
    for shard in range(16):
        assert [r.slot for r in rows if r.shard == shard] == list(range(sum(r.shard == shard for r in rows)))


def test_nulls_repeated_rows_clashing_columns_and_empty_table(spark):
    schema = "doc_id bigint, text string, row string, start int, shard int"
    docs = spark.createDataFrame([(None, None, "a", 1, 9), (1, "é", "b", 2, 9), (1, "é", "b", 2, 9), (2, "", None, None, 9)], schema)
    rows = balanced_shards(docs, 2).collect()
    assert sorted((r.doc_id or 0, r.size, r.shard, r.slot) for r in rows) == [(0, 1, 0, 0), (1, 3, 0, 1), (1, 3, 1, 0), (2, 1, 1, 1)]
    assert balanced_shards(docs.limit(0), 2).collect() == []
