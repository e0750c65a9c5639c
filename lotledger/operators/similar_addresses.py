"""Lots whose addresses are probably one place keyed in differently.

Comparing every address with every other one does not scale, so each text is
looked up by what is left of it after up to :data:`MOST_EDITS` deletions: two
texts that few edits apart always share such a remainder. A lookup also holds
the numbers of the address, which must agree, and skips digits and spaces,
since leaving characters out never adds edits. Only texts that meet in a lookup
are compared. Lots with equal texts are one entry throughout, so a text that
very many lots share is compared once. A text has hundreds of lookups, so these
carry its hash, and the texts join the pairs that met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.addresses import lot_addresses
from lotledger.operators.ranking import best_of
from lotledger.sources.workspace import stored

#: Most characters inserted, deleted or replaced between two similar addresses.
MOST_EDITS = 2

#: Letters from the start of an address that lookups cover; a long access note behind them adds none.
LOOKUP_LETTERS = 24


def comparable_address(address: Column | str, city: Column | str) -> Column:
    """Address and city in upper case, with single spaces and none at the ends."""
    joined = F.concat(F.col(address) if isinstance(address, str) else address, F.lit(" "), F.coalesce(city, F.lit("")))
    return F.trim(F.regexp_replace(F.upper(joined), "[ \t]+", " "))


def _remainders(letters: Column) -> Column:
    """What is left of ``letters`` after no, one or two deletions."""
    end = F.length(letters)

    def without(text: Column, place: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, end))

    def without_two(second: Column) -> Column:
        # A first place equal to the second one stands for a single deletion.
        rest = without(letters, second)
        return F.transform(F.sequence(F.lit(1), second), lambda first: F.when(first == second, rest).otherwise(without(rest, first)))

    deleted = F.when(end > 0, F.flatten(F.transform(F.sequence(F.lit(1), end), without_two))).otherwise(F.array())
    return F.array_distinct(F.concat(F.array(letters), deleted))


def _numbers(text: str) -> Column:
    return F.concat_ws(" ", F.regexp_extract_all(text, F.lit("([0-9]+)")))


def _similar_texts(texts: DataFrame) -> DataFrame:
    """Pairs of different ``text`` with equal numbers and few edits between them, each in both directions."""
    letters = F.substring(F.regexp_replace("text", "[0-9 ]", ""), 1, LOOKUP_LETTERS)
    # Taken from an array, the letters are worked out once per text, not once per remainder.
    remainders = F.flatten(F.transform(F.array(letters), _remainders))
    # A text has hundreds of lookups, so small partitions of texts must stay apart.
    spread = texts.select("text").repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "text")
    lookups = spread.select(
        F.xxhash64("text").alias("a"), _numbers("text").alias("numbers"), F.explode(remainders).alias("rest")
    ).select("a", F.xxhash64("numbers", "rest").alias("lookup"))
    # Spark judges the lookups by the size of the texts and would broadcast them.
    other = lookups.select("lookup", F.col("a").alias("b")).hint("merge")
    # Stored first, since Spark would otherwise compare texts before it drops their repeated meetings.
    met = stored(lookups.join(other, "lookup").where("a < b").select("a", "b").distinct())
    named = met.join(texts.select(F.xxhash64("text").alias("a"), "text"), "a")
    named = named.join(texts.select(F.xxhash64("text").alias("b"), F.col("text").alias("other")), "b")
    alike = named.where(_numbers("text") == _numbers("other")).select("text", "other")
    pairs = alike.withColumn("edits", F.levenshtein("text", "other", MOST_EDITS)).where("edits >= 0")
    return pairs.unionByName(pairs.select(F.col("other").alias("text"), F.col("text").alias("other"), "edits"))


def similar_addresses(lot: DataFrame) -> DataFrame:
    """Per lot with a similar other lot: how many there are, and the nearest.

    Two lots are similar if their address and city hold the same numbers in the
    same order and at most :data:`MOST_EDITS` edits turn one into the other;
    case and spacing do not count. The nearest has the fewest edits, then the
    lowest lot number. Lots without a street number take no part.
    """
    numbered = lot.where(F.col("street_number").rlike("[0-9]"))
    lots = lot_addresses(numbered).select("lot_no", comparable_address("service_address", F.col("city")).alias("text"))
    texts = lots.groupBy("text").agg(F.count("*").alias("lots"), F.min("lot_no").alias("first"))
    shared = lots.join(texts.where("lots > 1"), "text").where("lot_no > first")
    seconds = shared.groupBy("text").agg(F.min("lot_no").alias("second"))
    others = texts.select(F.col("text").alias("other"), F.col("lots").alias("other_lots"), F.col("first").alias("other_first"))
    near = _similar_texts(texts).join(others, "other").groupBy("text").agg(
        F.sum("other_lots").alias("near_lots"),
        best_of([-F.col("edits"), -F.col("other_first")], [F.col("edits"), F.col("other_first").alias("lot_no")]).alias("near"),
    )
    known = texts.join(seconds, "text", "left").join(near, "text", "left").where("lots > 1 or near is not null")
    same = F.col("lots") > 1
    return lots.join(known, "text").select(
        "lot_no",
        (F.col("lots") - 1 + F.coalesce("near_lots", F.lit(0))).alias("similar_lots"),
        F.when(same, F.when(F.col("lot_no") == F.col("first"), F.col("second")).otherwise(F.col("first")))
        .otherwise(F.col("near.lot_no")).alias("nearest_lot_no"),
        F.when(same, 0).otherwise(F.col("near.edits")).alias("edits"),
    )
