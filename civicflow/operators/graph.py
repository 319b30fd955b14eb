"""Connected components of the address-parcel graph.

Addresses and parcel ids form a bipartite graph (a permit links its address
to its parcel). Each parcel is first contracted into a star around its
smallest address (one edge per link, never all pairs of a parcel's
addresses), which leaves a graph on addresses alone. Components are then
found with the alternating large-star / small-star algorithm (Kiveris et
al., "Connected Components in MapReduce and Beyond", 2014), which needs
O(log^2 n) rounds in the worst case and very few in practice. Every step is
a DataFrame aggregate and join; minimum aggregates combine on the map side,
so a node of very high degree does not overload one task. Each round's edge
set is written to the shared folder and read back, which cuts the lineage:
a long-running computation survives lost executors without recomputing
from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import materialize


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, without self loops or repeats."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.filter(F.col("u") != F.col("v")).distinct()


def _min_neighbour(edges: DataFrame) -> DataFrame:
    """m(u) = the smallest of u and its neighbours."""
    return edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))


def _large_star(edges: DataFrame, m: DataFrame) -> DataFrame:
    """Connect every larger neighbour v of u to m(u)."""
    return _undirected(
        edges.join(m, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and every smaller neighbour of u to the smallest of them."""
    smaller = edges.filter(F.col("v") < F.col("u"))
    m = materialize(smaller.groupBy("u").agg(F.min("v").alias("m")), "components")
    moved = smaller.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = m.select("u", F.col("m").alias("v"))
    return _undirected(moved.unionByName(centre))


def components(edges: DataFrame) -> DataFrame:
    """``edges``: columns u and v. Returns u and m for every node that has an
    edge to another node: m is the smallest node of u's component.

    The minimum of each node is written out before it is joined back to the
    edges. Read from a file, that side carries no partitioning that the join
    could reuse, so adaptive execution may split the partition of a node of
    very high degree over many tasks."""
    edges = materialize(_undirected(edges), "components")
    while True:
        # m(u) serves both the termination check and the next large-star step.
        m = materialize(_min_neighbour(edges), "components")
        # Stop when every edge joins nodes with the same m: m is then constant
        # on each component and equals its smallest node.
        pending = (
            edges.join(m, "u")
            .join(m.select(F.col("u").alias("v"), F.col("m").alias("mv")), "v")
            .filter(F.col("m") != F.col("mv"))
        )
        if pending.isEmpty():
            return m
        edges = materialize(_small_star(_large_star(edges, m)), "components")


def address_components(addresses: DataFrame, links: DataFrame) -> DataFrame:
    """``addresses``: one column addrkey (distinct). ``links``: addrkey,
    prclid (distinct, non-NULL). Returns addrkey and label, the smallest
    addrkey of its component."""
    centre = materialize(links.groupBy("prclid").agg(F.min("addrkey").alias("c")), "components")
    stars = links.join(centre, "prclid").select(F.col("addrkey").alias("u"), F.col("c").alias("v"))
    labels = components(stars).select(F.col("u").alias("addrkey"), F.col("m").alias("label"))
    return addresses.join(labels, "addrkey", "left").select(
        "addrkey", F.coalesce("label", "addrkey").alias("label")
    )


def linked_property_groups(caseinfo: DataFrame, bldgappl: DataFrame) -> DataFrame:
    """Per address of cases or permits: its group's smallest addrkey, number
    of addresses and number of distinct parcel ids."""
    addresses = caseinfo.select("addrkey").unionByName(bldgappl.select("addrkey")).distinct()
    links = bldgappl.filter(F.col("prclid").isNotNull()).select("addrkey", "prclid").distinct()
    comp = address_components(addresses, links)
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("group_addresses"))
    parcels = (
        links.join(comp, "addrkey")
        .select("label", "prclid")
        .distinct()
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("group_parcels"))
    )
    return (
        comp.join(sizes, "label")
        .join(parcels, "label", "left")
        .select(
            "addrkey",
            F.col("label").alias("group_addrkey"),
            "group_addresses",
            F.coalesce("group_parcels", F.lit(0)).cast("long").alias("group_parcels"),
        )
    )
