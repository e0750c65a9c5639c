"""Fill-in-the-middle outputs against a plain-Python statement of the rule, and back."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from lotledger.llm import infill

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

TEXTS = [
    None,
    "",
    " ",
    "one",
    "  two words \n",
    "a b c d e f g h",
    "a b c d e f g h",
    "ünïcode – 漢字 \U0001f600 end",
    "holds <M> itself",
    "ends in <",
    "P> starts like the end of a mark",
    "no break spaces are no white space",
    "null\x00byte and\x1ccontrol",
    "long " * 400_000,
]


def _expected(text, doc_id, how):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"{how.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= how.percent:
        return len(tokens), "plain", None, None, text
    first, second = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:first], tokens[first:second], tokens[second:]))
    suffix_first = h[3] % 100 < how.suffix_first
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if suffix_first else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(tokens), "spm" if suffix_first else "psm", len(prefix), len(middle), output


@pytest.mark.parametrize("how", [infill.Infill(), infill.Infill(seed=7, percent=100, suffix_first=50)])
@pytest.mark.parametrize("partitions", [1, 5])
def test_outputs_follow_the_rule_and_go_back(spark, how, partitions):
    rows = [(i if i != 3 else None, text, "x") for i, text in enumerate(TEXTS * 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string").repartition(partitions)
    changed = docs.select("doc_id", "text", infill.infilled(F.col("text"), F.col("doc_id"), how).alias("f"))
    changed = changed.select("doc_id", "text", "f.*")
    back = changed.withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    assert len(back) == len(rows)
    for r in back:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _expected(r.text, r.doc_id, how)
        assert r.back == (r.text or "")
    assert {r.form for r in back} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert docs.select(infill.infilled(F.col("text"), F.col("doc_id"))).collect() == []
