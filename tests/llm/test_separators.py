"""Documents found in flat token files, whatever the blocks they are read in."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lotledger.llm.separators import document_tokens

END = 60000


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_documents_are_found_across_blocks(spark, size):
    rng = random.Random(size)
    files = {
        "a": [rng.choice([0, 1, 3, 30]) for _ in range(40)],
        "b": [25],
        "c": [0, 0, 0],
    }
    rows, expected = [], []
    for name, lengths in files.items():
        ids = [x for n in lengths for x in [*rng.choices(range(50000), k=n), END]] + ([5, 6] if name == "b" else [])
        start = 0
        for i, n in enumerate(lengths):
            expected.append((name, i, start, n, True))
            start += n + 1
        if name == "b":
            expected.append((name, 1, start, 2, False))
        for block, at in enumerate(range(0, len(ids), size)):
            rows.append((name, block, bytearray(np.array(ids[at : at + size], "<u2").tobytes())))
    rng.shuffle(rows)
    blocks = spark.createDataFrame([*rows, ("d", 0, None)], "file string, block int, content binary")
    assert sorted(tuple(r) for r in document_tokens(blocks, END).collect()) == sorted(expected)


def test_nameless_files_repeated_blocks_other_columns_and_empty_table(spark):
    def content(*ids: int) -> bytearray:
        return bytearray(np.array(ids, "<u2").tobytes())

    rows = [
        (None, 0, content(1, 2), 9),
        (None, 1, content(3, END), 9),
        ("a", 0, content(1, END), 9),
        ("a", 0, content(1, END), 9),
        ("b", 1, content(4, END), 9),
        ("b", None, content(5), 9),
        ("c", 0, content(), 9),
    ]
    blocks = spark.createDataFrame(rows, "file string, block int, content binary, tokens int")
    found = {tuple(r) for r in document_tokens(blocks, END).collect()}
    assert found == {(None, 0, 0, 3, True), ("a", 0, 0, 1, True), ("a", 1, 2, 1, True), ("b", 0, 0, 2, True)}
    assert document_tokens(blocks.limit(0), END).count() == 0
