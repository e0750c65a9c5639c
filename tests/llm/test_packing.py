"""Packing: bounds hold, nothing overlaps, and the number of sequences is at its bound or next to it."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lotledger.llm import packing
from lotledger.llm.bpe import read_vocabulary


@pytest.mark.parametrize("seed", range(20))
def test_best_fit_is_valid_and_not_below_the_bound(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 101, rng.integers(1, 300))
    bins = packing.best_fit_decreasing(lengths, 100)
    assert np.bincount(bins, lengths).max() <= 100
    assert packing.bins_needed(lengths, 100) <= bins.max() + 1


def test_bound_sees_items_that_cannot_share():
    assert packing.bins_needed(np.array([51] * 9 + [3]), 100) == 9
    assert packing.bins_needed(np.array([51] * 9 + [49] * 9 + [1]), 100) == 10


def test_groups_exchange_items_until_no_sequence_is_saved(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ITEMS", 40)
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 60, 500).tolist() + [100, 100]
    items = spark.createDataFrame([(i, int(n), "x") for i, n in enumerate(lengths)], "item int, length bigint, bin string")
    rows = packing.packed(items, 100).collect()
    assert sorted(r.item for r in rows) == list(range(502))
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for place in places.values():
        at = 0
        for offset, length in sorted(place):
            assert offset == at
            at += length
        assert at <= 100
    assert len(places) <= 1.02 * packing.bins_needed(np.array(lengths), 100)
    assert packing.packed(items.limit(0), 100).collect() == []


def test_pieces_hold_the_library_s_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {1: "the cat sat on the mat " * 30, 2: "", 3: None, 4: "a b c"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    library = Tokenizer.from_file(path)
    found = defaultdict(bytes)
    for r in sorted(packing.token_pieces(docs, read_vocabulary(path), 16).collect()):
        assert r.start == 16 * r.piece == len(found[r.doc_id]) // 4
        assert r.length == len(r.tokens) // 4 <= 16
        found[r.doc_id] += bytes(r.tokens)
    for i, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert zlib.crc32(found[i]) == zlib.crc32(np.array(ids, "<u4").tobytes())
