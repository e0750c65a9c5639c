"""Near-duplicate groups compared with a pairwise search over the full shingle sets."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from lotledger.llm.near_duplicates import Similarity, near_duplicate_groups, sketches

FOUR_WORDS = Similarity(words=4)


def expected(rows, words, percent=80):
    """(set size, smallest id reachable) per id, by comparing every pair."""
    sets, root = {}, {}
    for i, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
        root[i] = i

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def found(spark, rows, how):
    df = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), how=how)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_edited_copies_chains_and_shared_passages(spark):
    """Made-up texts: copies edited again and again, one passage in many documents, short and odd texts."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = []
    for length in (6, 30, 55, 90, 400):
        text = rng.choices(vocabulary, k=length)
        for _ in range(12):
            text = list(text)
            for _ in range(rng.choice([0, 1, 1, 2, 6]) * max(1, length // 60)):
                text[rng.randrange(length)] = rng.choice(vocabulary)
            texts.append(" ".join(text))
    texts += [passage + " " + " ".join(rng.choices(vocabulary, k=rng.choice([5, 20, 80]))) for _ in range(60)]
    texts += ["", None, " \t\n", "one", "ONE", "one two", "One\x0btwo", "one\xa0two", "a b c d", "a b c d a b c d"]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=10))
    assert found(spark, rows, FOUR_WORDS) == expected(rows, 4)


def test_one_large_group_of_differing_copies_is_one_component(spark):
    """Made-up copies, each with a word of its own, of which not every two are near."""
    rng = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(300):
        text = list(base)
        for k in range(rng.choice([1, 2, 3])):
            text[rng.randrange(120)] = f"own{i}x{k}"
        rows.append((i, " ".join(text)))
    assert found(spark, rows, FOUR_WORDS) == expected(rows, 4)


def test_repeated_rows_null_ids_other_columns_and_empty_table(spark):
    schema = "doc_id bigint, text string, value bigint, component string"
    rows = [(1, "a b c d e f", 7, "x"), (1, "a b c d e f", 7, "x"), (None, "a b c d e f", None, None), (2, None, 1, "y")]
    docs = spark.createDataFrame(rows, schema)
    result = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in result) == [
        (0, 2, 1), (1, 2, 1), (1, 2, 1), (2, 0, 2),
    ]
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_a_filter_on_sketches_does_not_make_them_twice(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id bigint, text string")
    described = docs.select("doc_id", sketches(F.col("text"), FOUR_WORDS).alias("s")).select("doc_id", "s.*")
    plan = described.where("n_shingles > 0 and doc_id is not null")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
