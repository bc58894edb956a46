"""Connected components over membership edges, as iterated DataFrame joins.

Records that share a key (cases sharing a defendant, parties sharing a
number and last name) form a bipartite graph of nodes and hubs. Linking
every pair of nodes on a hub would be quadratic in the hub's size, and a
placeholder party or a shared main line can sit on a large share of all
rows, so pairs are never built. Instead every round takes the smallest label
of each hub (two partially aggregated group-bys) and gives it both to the
hub's nodes and to the nodes that their old labels name, then replaces each
label by its own label's label. Labels so merge as trees, and even a long
chain settles in about as many rounds as its length has binary digits. Each
round is a table in the shared work folder: a lost executor costs the current
round only, and the table before last is deleted.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.session import fresh_dir
from docketflow.sources import fs


def _least_labels(by_hub: DataFrame) -> DataFrame:
    """The smallest label of each hub that has several.

    Grouped by one column more than a join by hub uses: the join then shuffles both sides
    itself, and adaptive execution can split a hub with very many nodes.
    """
    labels = by_hub.groupBy("hub", F.xxhash64("hub").alias("spread")).agg(F.min("label").alias("least"), F.max("label").alias("most"))
    return labels.where("least < most").select("hub", "least")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes``: one column ``node`` (long). ``edges``: columns ``node`` and
    ``hub``; nodes sharing a hub are connected. Returns ``node, component``.
    Nulls are left out, and so are edges whose node is not among ``nodes``.
    """
    spark = nodes.sparkSession
    folder = fresh_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    nodes = nodes.select(F.col("node").cast("long")).where("node is not null").distinct()
    edges = edges.select(F.col("node").cast("long"), "hub").where("node is not null and hub is not null").distinct()
    edges = stored(edges.join(nodes, "node", "left_semi"), "edges")
    labels = nodes.select("node", F.col("node").alias("label"))
    for step in count():
        by_hub = edges.join(labels, "node")
        least = _least_labels(by_hub)
        lower = by_hub.join(least, "hub").where("label > least")
        offers = lower.select("node", "least").union(lower.select(F.col("label").alias("node"), "least"))
        offers = offers.groupBy("node").agg(F.min("least").alias("least"))
        moved = labels.join(offers, "node", "left").select(
            "node", F.least("label", "least").alias("label"), F.col("least").isNotNull().alias("changed")
        )
        moved = stored(moved, f"moved-{step}")
        parent = moved.where("label < node").select(F.col("node").alias("parent"), F.col("label").alias("above"))
        jumped = moved.join(parent, moved["label"] == parent["parent"], "left").select("node", F.coalesce("above", "label").alias("label"), "changed")
        settled = moved.where("changed").isEmpty()
        labels = stored(jumped, f"labels-{step}").select("node", "label")
        fs.delete(spark, f"{folder}/moved-{step}")
        if step:
            fs.delete(spark, f"{folder}/labels-{step - 1}")
        if settled:
            fs.delete(spark, f"{folder}/edges")
            return labels.withColumnRenamed("label", "component")


def with_component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``size``, the number of nodes sharing each component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component")
