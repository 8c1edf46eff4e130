"""Connected components of customers linked by shared identities.

Customers are nodes; two customers are linked when rows of both carry the same
(alternateid_type, alternateid). Each identity group is first turned into a
star around its smallest customer, so a group never emits all its pairs. The
components are then found with the alternating large-star / small-star
algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014): every round is a few aggregations and joins, the number of rounds
grows with the logarithm of the component size, and on convergence every node
points at the smallest node of its component. Each round's edges are
checkpointed, so the lineage stays one round long.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

log = logging.getLogger("shopstream")

# Rounds after which a non-converging run is reported as an error.
MAX_ROUNDS = 200


def _both_ways(edges: DataFrame) -> DataFrame:
    e = edges.where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    # Link every larger neighbour of u to the smallest node around u.
    m = edges.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    out = edges.join(m, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return _both_ways(out)


def _small_star(edges: DataFrame) -> DataFrame:
    # Link u and its smaller neighbours to the smallest of them.
    smaller = edges.where(F.col("dst") < F.col("src"))
    m = smaller.groupBy("src").agg(F.min("dst").alias("m"))
    j = smaller.join(m, "src")
    out = j.select(F.col("dst").alias("src"), F.col("m").alias("dst")).unionByName(
        j.select(F.col("src"), F.col("m").alias("dst"))
    )
    return _both_ways(out)


def _fingerprint(edges: DataFrame) -> tuple:
    """Number and hash sum of the edges, which tell whether a round has changed any."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """`node`, `component_id` (smallest node of its component) and `component_size`.

    `nodes` has a `node` column; `edges` has `src` and `dst` columns of nodes.
    """
    checkpoint_root(nodes.sparkSession)
    current = _both_ways(edges).checkpoint()
    before = _fingerprint(current)
    for round_no in range(1, max_rounds + 1):
        current = _small_star(_large_star(current)).checkpoint()
        after = _fingerprint(current)
        changed, before = after != before, after
        if not changed:
            log.info("components converged after %d rounds", round_no)
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # After convergence each non-minimal node has exactly one edge, to its minimum.
    parent = current.groupBy("src").agg(F.min("dst").alias("p")).select(F.col("src").alias("node"), F.least("src", "p").alias("component_id"))
    labelled = (
        nodes.select("node").distinct().join(parent, "node", "left")
        .select("node", F.coalesce("component_id", "node").alias("component_id"))
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select("node", "component_id", "component_size")


def identity_edges(identities: DataFrame, customer: str = "cosmos_customerid") -> DataFrame:
    """Star edges: every customer of an identity group linked to the group's smallest customer."""
    pairs = identities.select(customer, "alternateid_type", "alternateid").distinct()
    hub = pairs.groupBy("alternateid_type", "alternateid").agg(F.min(customer).alias("hub"))
    return (
        pairs.join(hub, ["alternateid_type", "alternateid"])
        .where(F.col(customer) != F.col("hub"))
        .select(F.col(customer).alias("src"), F.col("hub").alias("dst"))
        .distinct()
    )


def identity_components(identities: DataFrame, customer: str = "cosmos_customerid") -> DataFrame:
    """Every customer id with the smallest id of its linked group and the group's size."""
    nodes = identities.select(F.col(customer).alias("node"))
    out = connected_components(nodes, identity_edges(identities, customer))
    return out.select(F.col("node").alias(customer), "component_id", "component_size")
