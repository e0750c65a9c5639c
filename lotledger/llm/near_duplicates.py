"""Groups of documents whose word shingles overlap by a Jaccard similarity of 0.8 or more.

A document's set holds the hashes of its distinct word shingles. The k
smallest hashes of a set are its sketch, so one hash function serves all
documents; a small set is kept whole. The steps:

1. Documents with equal sets are folded into one representative.
2. Inverted lists of retained values propose pairs. Two small sets over the
   threshold share at least that part of their values, two sketches at least
   ``needed`` of them (but for one pair in some hundred million). A document
   therefore enters the lists of only as many of its rarest values as it can
   have of its own, and one more. A passage that very many documents share is
   frequent, and so opens no list for documents with enough text of their own.
   Sets of about the size that is still kept whole are looked up both ways.
3. The sketch of a pair's union estimates its similarity and filters.
4. The full sets, compared exactly, decide.

Within a list, the smallest document is paired with the others first. A group of
copies is thus linked by about as many pairs as it has documents. Documents
whose sketches then still share a list with one they are not linked to get
sketches many times larger, which tell documents that only have a long passage in
common from near-duplicates. In what lists remain, about a square root of the
documents is paired with the rest, then what is left, so every pair of unlinked
documents that can be near is looked at.

With ``Similarity.whole`` above the size of the largest set no sketch is ever
used, and the search is exact.

Words are runs of bytes other than space and tab to carriage return, A-Z
lower-cased. A text with fewer words than a shingle is one shingle; null,
empty and blank texts have an empty set and are linked with nothing. Rows
that repeat an id must repeat its text. A row with a null id joins the group of
an equal text, if there is one, and links nothing itself.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.graph import connected_components
from lotledger.sources.workspace import shared_root

#: Most ids, of eight bytes each, that are sent to every task; more are joined by a shuffle.
MOST_BROADCAST = 1_000_000
#: How many of a document's lists before the current one are compared to see whether a pair came up already.
EARLIER_LISTS = 4
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


@dataclass(frozen=True)
class Similarity:
    """What counts as near: ``percent`` of the union shared, on shingles of ``words`` words."""

    words: int = 5
    percent: int = 80
    #: The largest set that is kept whole.
    whole: int = 256
    #: Hashes kept of larger sets, and those that two sketches over the threshold share.
    sketch: int = 128
    needed: int = 72

    def finer(self) -> Similarity:
        """The same similarity on sketches large enough to tell 70 % from 80 %."""
        return replace(self, whole=max(4096, self.whole), sketch=2048, needed=2048 * self.percent // 100 - 121)


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """Distinct 64-bit hashes of the word shingles of a text, ascending."""
    found = text.lower().split()
    if not found:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = max(1, len(found) - words + 1)
    mixed = np.full(n, len(found) if len(found) < words else words, np.uint64)
    for i in range(min(words, len(found))):
        mixed = (mixed ^ hashes[i : i + n]) * _MIX
        mixed ^= mixed >> _SHIFT
    return np.unique(mixed.view(np.int64))


def shingles(text: Column, words: int) -> Column:
    """The whole set of a text column as ``array<bigint>``."""

    @F.arrow_udf("array<bigint>")
    def hashed(texts: pa.Array) -> pa.Array:
        sets = [shingle_hashes(t.as_buffer().to_pybytes() if t.is_valid else b"", words) for t in texts]
        ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *sets])))

    return hashed(text)


def sketches(text: Column, how: Similarity) -> Column:
    """Per text: the size of its set, a 128-bit digest of the set, and its hashes or the smallest of them."""

    @F.arrow_udf("struct<n_shingles:bigint,digest:binary,sketch:array<bigint>>")
    def sketched(texts: pa.Array) -> pa.Array:
        sizes, digests, kept = [], [], []
        for t in texts:
            found = shingle_hashes(t.as_buffer().to_pybytes() if t.is_valid else b"", how.words)
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()))
            kept.append(found if len(found) <= how.whole else found[: how.sketch])
        ends = np.cumsum([0, *map(len, kept)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *kept])))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists], ["n_shingles", "digest", "sketch"]
        )

    # Spark would run a deterministic function again, in a process of its own, for each filter on its result.
    return sketched.asNondeterministic()(text)


def _index(sets: DataFrame, how: Similarity) -> DataFrame:
    """The inverted lists, each with two documents or more; ``left`` counts a document's values from this one on."""
    size = F.col("n_shingles")
    small = F.struct(F.lit(True).alias("small"), "sketch")
    # Inverted bits keep the lists of sketches apart from those of whole sets.
    smallest = F.transform(F.slice("sketch", 1, how.sketch), F.bitwise_not)
    large = F.struct(F.lit(False).alias("small"), smallest.alias("sketch"))
    ways = F.array(F.when(size <= how.whole, small), F.when(size * 100 > how.whole * how.percent, large))
    looked_up = sets.select("id", F.inline(F.array_compact(ways)))
    retained = looked_up.select("id", "small", F.explode("sketch").alias("value"))
    shared = retained.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1").checkpoint()
    held = retained.join(shared, "value").groupBy("id", "small").agg(
        F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("held")
    )
    # Values of one document only are the rarest and take the first places.
    needed = F.when(F.col("small"), F.ceil(size * how.percent / 100)).otherwise(how.needed)
    places = F.size("held") - needed + 1
    return (
        held.join(sets.select("id", "n_shingles"), "id")
        .withColumn("places", places.cast("int"))
        .where("places > 0")
        .select("id", "n_shingles", "small", F.size("held").alias("n"), F.posexplode(F.slice("held", F.lit(1), F.col("places"))))
        .select("id", "n_shingles", "small", "col.value", "col.holders", (F.col("n") - F.col("pos")).alias("left"))
        .checkpoint()
    )


def _likely(how: Similarity) -> Column:
    """Whether two sets are near as seen in the sketch of their union; certain if both are whole."""
    a, b = F.col("sketch_a"), F.col("sketch_b")
    whole = (F.col("n_shingles_a") <= how.whole) & (F.col("n_shingles_b") <= how.whole)
    both = F.size(F.array_intersect(a, b))
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, how.sketch)
    sampled = F.size(F.array_intersect(F.array_intersect(a, b), union)) >= how.needed
    return F.when(whole, both * 100 >= (F.size(a) + F.size(b) - both) * how.percent).otherwise(sampled)


def _confirmed(pairs: DataFrame, sets: DataFrame, full: DataFrame, how: Similarity) -> DataFrame:
    """The pairs (a, b) that are near, by the sketches first and then by the full sets."""

    def with_sides(pairs: DataFrame, side: DataFrame, *columns: str) -> DataFrame:
        for end in ("a", "b"):
            named = [F.col(c).alias(f"{c}_{end}") for c in columns]
            pairs = pairs.join(side.select(F.col("id").alias(end), *named), end)
        return pairs

    likely = with_sides(pairs, sets, "sketch", "n_shingles").where(_likely(how))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (
        with_sides(likely.select("a", "b"), full, "set")
        .where(both * 100 >= (F.size("set_a") + F.size("set_b") - both) * how.percent)
        .select("a", "b")
    )


def _components(links: DataFrame) -> DataFrame:
    """The component of every document that a link names."""
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    return connected_components(links.select(F.explode(F.array("a", "b")).alias("id")), edges)


def _merged(labels: DataFrame, found: DataFrame) -> DataFrame:
    """The components once new links join some of them: only those are worked out again."""
    ends = found
    for end in ("a", "b"):
        label = labels.select(F.col("id").alias(end), F.col("component").alias(f"{end}_label"))
        ends = ends.join(label, end, "left")
    ends = ends.select(F.coalesce("a_label", "a").alias("a"), F.coalesce("b_label", "b").alias("b")).distinct()
    joined = _components(ends.checkpoint()).withColumnRenamed("component", "joined")
    # A document that had no link before is a component of its own, with its id for a label.
    known = labels.join(joined.withColumnRenamed("id", "component"), "component", "full")
    return known.select(F.coalesce("id", "component").alias("id"), F.coalesce("joined", "component").alias("component")).checkpoint()


def _possible(how: Similarity) -> Column:
    """Whether two sets that meet in a list can be near: alike in size, with enough values after the common one in both."""
    size, other_size = F.col("n_shingles"), F.col("other_size")
    shared = F.when(F.col("small"), (size + other_size) * how.percent / (100 + how.percent)).otherwise(how.needed)
    return (F.least(size, other_size) * 100 >= F.greatest(size, other_size) * how.percent) & (
        F.least("left", "other_left") >= shared
    )


def _first_pairs(index: DataFrame, how: Similarity) -> DataFrame:
    """Each document of a list with the smallest one there."""
    hubs = index.groupBy("value").agg(F.min(F.struct("id", "n_shingles", "left")).alias("hub"))
    hubs = hubs.select(
        "value", F.col("hub.id").alias("b"), F.col("hub.n_shingles").alias("other_size"), F.col("hub.left").alias("other_left")
    ).checkpoint()
    pairs = index.join(hubs, "value").where((F.col("id") != F.col("b")) & _possible(how))
    return pairs.select(F.col("id").alias("a"), "b").distinct()


def _open_lists(index: DataFrame, labels: DataFrame) -> DataFrame:
    """The part of the index whose lists hold documents of several components, with each document's ``component``."""
    placed = index.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id")).checkpoint()
    several = placed.groupBy("value").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    return placed.join(several.where("least <> most").select("value"), "value").checkpoint()


def _other_pairs(placed: DataFrame, chosen: Column, how: Similarity) -> DataFrame:
    """Pairs of documents that share a list and no component, one of them among the ``chosen``."""
    # A pair belongs to the first list that holds both; where the lists before agree, it came up there.
    before = Window.partitionBy("id", "small").orderBy(F.desc("left")).rowsBetween(-EARLIER_LISTS, -1)
    placed = placed.withColumn("earlier", F.collect_list("value").over(before))
    others = placed.select(
        "value",
        "holders",
        F.col("id").alias("b"),
        F.col("n_shingles").alias("other_size"),
        F.col("left").alias("other_left"),
        F.col("component").alias("other"),
        F.col("earlier").alias("other_earlier"),
    )
    return (
        placed.drop("holders")
        .join(others.where(chosen), "value")
        .where((F.col("component") != F.col("other")) & _possible(how) & ~F.arrays_overlap("earlier", "other_earlier"))
        .select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b"))
        .distinct()
    )


def _linked(index: DataFrame, sets: DataFrame, full: DataFrame, how: Similarity) -> DataFrame:
    """The component of every document that is near another one."""
    labels = _components(_confirmed(_first_pairs(index, how), sets, full, how).checkpoint())
    placed = _open_lists(index, labels)
    if placed.isEmpty():
        return labels
    # Sketches that still share a list are made finer: most of these documents only share a long passage.
    how = how.finer()
    undecided = placed.select("id").distinct().checkpoint()
    size = F.size("set")
    kept = F.when(size <= how.whole, F.col("set")).otherwise(F.slice("set", 1, how.sketch))
    sets = full.join(undecided, "id", "left_semi").select("id", size.alias("n_shingles"), kept.alias("sketch"))
    sketched = placed.where("not small").select("id").distinct()
    # Hashing the values again keeps these lists apart from those of the sets that were whole before.
    finer = _index(sets.join(sketched, "id", "left_semi"), how).withColumn("value", F.xxhash64("value"))
    index = finer.unionByName(placed.where("small").drop("component"))
    for chosen in (F.pmod(F.xxhash64("b"), F.ceil(F.sqrt("holders"))) == 0, F.lit(True)):
        placed = _open_lists(index, labels)
        if placed.isEmpty():
            break
        found = _confirmed(_other_pairs(placed, chosen, how), sets, full, how).checkpoint()
        if not found.isEmpty():
            labels = _merged(labels, found)
    return labels


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", how: Similarity | None = None
) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id it is linked with, directly or not.

    One row per row of ``docs``; the other columns of ``docs`` are not carried.
    """
    how = how or Similarity()
    shared_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    described = texts.select("id", sketches(F.col("text"), how).alias("s")).select("id", "s.*")
    # One document stands for all with an equal set; empty sets stand alone.
    sets = (
        described.where("n_shingles > 0 and id is not null")
        .groupBy("digest", "n_shingles")
        .agg(F.min(F.struct("id", "sketch")).alias("first"))
        .select("digest", "n_shingles", "first.*")
        .checkpoint()
    )
    index = _index(sets, how)
    listed = index.select("id").distinct().checkpoint()
    if listed.count() <= MOST_BROADCAST:
        listed = F.broadcast(listed)
    full = (
        texts.join(listed, "id", "left_semi")
        .dropDuplicates(["id"])
        .select("id", shingles(F.col("text"), how.words).alias("set"))
        .checkpoint()
    )
    labels = _linked(index, sets.join(listed, "id", "left_semi").checkpoint(), full, how)
    classes = sets.join(labels, "id", "left").select("digest", F.coalesce("component", "id").alias("class"))
    # The texts are described a second time here; keeping every document's sketch would take more than that saves.
    return (
        described.select("id", "n_shingles", "digest")
        .join(classes.checkpoint(), "digest", "left")
        .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("class", "id").alias("component_id"))
    )
