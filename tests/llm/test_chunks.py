"""Chunk fingerprints: whole, stable under shifts, and measuring what two texts share."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lotledger.llm import chunks


def text(rng: random.Random, length: int) -> str:
    return "".join(rng.choices("abcdefghij  \né", k=length))


def test_chunks_cover_the_text_within_their_lengths():
    rng = random.Random(1)
    for data in (text(rng, 50_000).encode(), b"a" * 1000, b"abc", b"", text(rng, 1_500_000).encode()):
        ends = chunks.chunk_ends(data)
        sizes = [b - a for a, b in zip([0, *ends], ends)]
        assert sum(sizes) == len(data)
        assert all(chunks.SHORTEST <= s <= chunks.LONGEST for s in sizes[:-1])


def test_containment_follows_what_is_shared():
    rng = random.Random(2)
    first, second = text(rng, 20_000), text(rng, 20_000)
    own = chunks.fingerprint(first)
    assert chunks.containment(own, chunks.fingerprint("x" + first)) > 0.97
    assert abs(chunks.containment(own, chunks.fingerprint(first[:5_000] + second)) - 0.25) < 0.05
    assert chunks.containment(own, chunks.fingerprint(second)) < 0.02
    assert chunks.containment("", own) == chunks.containment(own, "") == 0
    assert chunks.containment("", "") == 1


def test_columns(spark):
    df = spark.createDataFrame([(None,), ("",), ("some text that is long enough to be cut " * 9,)], "text string")
    prints = df.select("text", chunks.text_fingerprint(F.col("text")).alias("p"))
    rows = prints.select("text", "p", chunks.fingerprint_containment(F.col("p"), F.col("p")).alias("near")).collect()
    assert all(r.p == chunks.fingerprint(r.text) and r.near == 1 for r in rows)
