"""Grouping lots into clusters of linked lots (connected components).

Lots that share something (a device that moved between them, a full
address, a customer number) are linked, and links are transitive. A
shared value never becomes all pairs of its lots: each lot is linked only
to the smallest lot holding the same value, which keeps the component
and costs one edge per lot and value, however many lots share it.

Components are found by repeated min-label propagation with pointer
jumping, one DataFrame step per round, until a round changes nothing. The
number of rounds grows with the logarithm of the longest chain. Labels are
checkpointed every round so the plan stays short, a lost executor recomputes
one round, and Spark can split the rows of one giant component or of one
value shared by very many lots over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.addresses import lot_addresses
from lotledger.sources.workspace import shared_root, stored


def star_edges(memberships: DataFrame, node: str, value: str) -> DataFrame:
    """Edges (src, dst) from each node to the smallest node sharing a value with it."""
    members = memberships.where(F.col(node).isNotNull() & F.col(value).isNotNull()).select(node, value)
    shared_root(memberships.sparkSession)
    hubs = members.groupBy(value).agg(F.min(node).alias("_hub")).checkpoint()
    return (
        members.join(hubs, value)
        .where(F.col(node) != F.col("_hub"))
        .select(F.col(node).alias("src"), F.col("_hub").alias("dst"))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id in its connected component.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (ids,
    undirected). Returns ``id`` and ``component``.

    In each round a node takes the smallest label among its neighbours and
    also passes it on to the node that its own label names, so whole trees
    move at once; then every label is replaced by the label of the node it
    names.
    """
    spark = nodes.sparkSession
    shared_root(spark)
    # Unions add up their inputs' partitions; without a limit they would grow from round to round.
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    both = stored(
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
        .coalesce(most)
    )
    labels = stored(nodes.select("id").distinct().select("id", F.col("id").alias("label")).coalesce(most))
    while True:
        offers = (
            both.join(labels.select(F.col("id").alias("dst"), F.col("label").alias("offer")), "dst")
            .groupBy(F.col("src").alias("id"))
            .agg(F.min("offer").alias("offer"))
        )
        offered = labels.join(offers, "id")
        lowered = (
            labels.select("id", F.col("label").alias("old"), "label")
            .unionByName(offered.select("id", F.lit(None).cast("bigint").alias("old"), F.col("offer").alias("label")))
            .unionByName(
                offered.select(F.col("label").alias("id"), F.lit(None).cast("bigint").alias("old"), F.col("offer").alias("label"))
            )
            .groupBy("id")
            .agg(F.min("old").alias("old"), F.min("label").alias("label"))
            .coalesce(most)
            .checkpoint()
        )
        named = lowered.select(F.col("id").alias("label"), F.col("label").alias("next"))
        jumped = lowered.join(named, "label").select("id", "old", F.col("next").alias("label"))
        jumped = jumped.coalesce(most).checkpoint()
        labels = jumped.select("id", "label")
        if jumped.where("label <> old").isEmpty():
            return labels.select("id", F.col("label").alias("component"))


def clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per node: ``cluster_id`` (smallest id in its component) and ``cluster_size``."""
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size")).checkpoint()
    return comp.join(sizes, "component").select(
        F.col("id").alias("lot_no"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def lot_device_clusters(con: DataFrame) -> DataFrame:
    """Lots linked, directly or through others, by devices recorded on both."""
    on_lots = con.where(F.col("lot_no").isNotNull()).select("lot_no", "ub_device_id")
    nodes = on_lots.select(F.col("lot_no").alias("id"))
    return clusters(nodes, star_edges(on_lots, "lot_no", "ub_device_id"))


def address_entity_clusters(lot: DataFrame, master: DataFrame) -> DataFrame:
    """Lots that are probably one place: same full address or a shared customer number."""
    addresses = lot_addresses(lot).select("lot_no", "address_key")
    customers = master.select("lot_no", "cust_no").join(lot.select("lot_no"), "lot_no", "left_semi")
    edges = star_edges(addresses, "lot_no", "address_key").unionByName(star_edges(customers, "lot_no", "cust_no"))
    nodes = lot.select(F.col("lot_no").alias("id"))
    return clusters(nodes, edges)
