"""Jobs over whole document tables against plain Python, row by row."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from lotledger.llm import jobs

PATTERNS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 1, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def test_secrets_of_documents(spark, folder, texts):
    found = jobs.documents_with_secrets(spark, folder).collect()
    assert {r.doc_id for r in found} == texts.keys()
    for r in found:
        spans = []
        for i, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
            kept = [m for m in pattern.finditer(texts[r.doc_id]) if len(m.group(group)) >= least]
            assert r[f"n_{kind}"] == len(kept)
            spans += [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for m in kept]
        listed = [s[2] for s in sorted(spans)]
        assert r.base_sha256 == _sha256(",".join(listed))
        assert set(listed) <= set(r.spans.split(","))
    assert sum(r.n_assign + r.n_access + r.n_hex for r in found) > 0


def test_infilled_documents_go_back(spark, folder, texts):
    found = jobs.infilled_documents(spark, folder).collect()
    assert {r.doc_id: r.restored_sha256 for r in found} == {i: _sha256(t) for i, t in texts.items()}
    assert {r.form for r in found} == {"plain", "psm", "spm"}
