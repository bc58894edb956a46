"""A Merkle manifest of a dataset: one root digest, and for each row a proof that it belongs to it.

Every row is a leaf. Rows with the same group value form a tree of their own, in which
neighbours are hashed in pairs until one node is left; the trees' roots, in order of
their group, form the top tree. A row's proof lists its sibling at every level, so the root can be
recomputed from the row and its proof alone, and any change to the row shows.

Proofs come from pointer jumping. At first a node knows its sibling and so reaches its
parent. A self-join then gives each node the siblings of the node that it reaches, which
doubles the distance, so a tree of height 30 takes five joins. After a join that reaches
2, 4, 8, ... levels up, only nodes on every 2nd, 4th, 8th, ... level are needed again,
so the joined tables shrink quickly and the rows themselves carry no more than their own proof.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketflow.session import fresh_dir

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_BITS = 8  # a task hashes runs of 2**8 neighbours, eight levels at a time
_STEP = "struct<digest: binary, left: boolean>"


def leaf_digest(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Hex SHA-256 of a row: each value as its UTF-8 length, a colon and the value; ``-`` for a null."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.encode(F.concat(*parts), "UTF-8"), 256)


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def _placed(rows: DataFrame, order: Sequence[str], folder: str) -> DataFrame:
    """Number the rows of each ``tree`` from 0 in ``pos``, and add its ``size``.

    Rows are range-partitioned, so a tree may span many tasks. Only one small row per
    tree and task is needed to know how many rows lie before.
    """
    keys = ["tree", *order]
    rows = _stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id()), folder, "rows")
    part = F.shiftright("row", 33)
    parts = rows.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = _stored(parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")), folder, "parts")
    return rows.withColumn("part", part).join(parts, ["tree", "part"]).withColumn("pos", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _hash_blocks(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """From each run of neighbours, the nodes above them with the sibling of each; the last one's is not known yet."""
    for batch in batches:
        rows = []
        for run in batch.to_pylist():
            level, pos = run["level"], run["block"] << bits
            width = -(-run["size"] // (1 << level))
            nodes = [x["digest"] for x in run["nodes"]]
            for _ in range(bits):
                if width == 1:
                    break
                for k, node in enumerate(nodes):
                    other = nodes[k ^ 1] if k ^ 1 < len(nodes) else None
                    rows.append((run["tree"], run["size"], level, pos + k, node, {"digest": other, "left": k % 2 == 1}))
                nodes = [hashlib.sha256("".join(x.hex() for x in nodes[k : k + 2]).encode()).digest() for k in range(0, len(nodes), 2)]
                level, pos, width = level + 1, pos >> 1, -(-width // 2)
            rows.append((run["tree"], run["size"], level, pos, nodes[0], None))
        columns = zip(*rows) if rows else [[]] * 6
        step = pa.struct([("digest", pa.binary()), ("left", pa.bool_())])
        types = {"tree": pa.string(), "size": pa.int64(), "level": pa.int32(), "pos": pa.int64(), "digest": pa.binary(), "step": step}
        yield pa.record_batch({name: pa.array(list(c), kind) for (name, kind), c in zip(types.items(), columns)})


def _prove(leaves: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """For leaves ``tree, size, pos, digest``: their ``tree, pos, steps`` to the root, and each tree's ``root``."""
    spark = leaves.sparkSession
    bits = BLOCK_BITS
    largest = leaves.agg(F.max("size")).first()[0] or 0
    height = max(0, largest - 1).bit_length()
    front, tables = leaves.select("tree", "size", F.lit(0).alias("level"), "pos", "digest"), []
    for level in range(0, max(1, height), bits):
        runs = front.groupBy("tree", "size", "level", F.shiftright("pos", bits).alias("block")).agg(F.array_sort(F.collect_list(F.struct("pos", "digest"))).alias("nodes"))
        nodes = _stored(runs.mapInArrow(lambda batches: _hash_blocks(batches, bits), f"tree string, size long, level int, pos long, digest binary, step {_STEP}"), folder, f"nodes-{level}")
        tables.append(f"{folder}/nodes-{level}")
        # A tree whose root is found ends here; its other open nodes are leaves of the next step.
        front = nodes.where(f"step is null and size > shiftleft(1L, {level + bits})").drop("step")
    nodes = spark.read.schema(nodes.schema).parquet(*tables)
    roots = nodes.where("step is null and shiftleft(1L, level) >= size").select("tree", F.col("digest").alias("root"))

    hops = nodes.where("step is not null").select("tree", "level", "pos", F.array("step").alias("steps"))
    proofs = leaves.select("tree", "pos").join(hops.where("level = 0").drop("level"), ["tree", "pos"], "left")
    reach = 1
    while reach < height:
        above = hops.where(F.col("level") == reach).select("tree", F.col("pos").alias("up"), F.col("steps").alias("more"))
        proofs = _joined(proofs, above, reach, ["tree", "up"]).select("tree", "pos", "steps")
        on = F.col("level") % (2 * reach)
        further = hops.where(on == reach).select("tree", F.col("level").alias("up_level"), F.col("pos").alias("up"), F.col("steps").alias("more"))
        lower = hops.where((on == 0) & (F.col("level") > 0)).withColumn("up_level", F.col("level") + reach)
        hops = _stored(_joined(lower, further, reach, ["tree", "up_level", "up"]).select("tree", "level", "pos", "steps"), folder, f"hops-{2 * reach}")
        reach *= 2
    return proofs.withColumn("steps", F.coalesce("steps", F.array().cast(f"array<{_STEP}>"))), roots


def _joined(lower: DataFrame, upper: DataFrame, reach: int, keys: list[str]) -> DataFrame:
    """Append to the steps of each node those of the node ``reach`` levels above, if it has any."""
    joined = lower.withColumn("up", F.shiftright("pos", reach)).join(upper, keys, "left")
    return joined.withColumn("steps", F.when(F.col("more").isNull(), F.col("steps")).otherwise(F.concat("steps", "more")))


def manifest(rows: DataFrame, columns: Sequence[str] = LEAF_COLUMNS, group: str = "lang", order: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """The proof of every row, in a tree per value of ``group``.

    Within a group, leaves ascend by ``order``, nulls first; rows that share its value are
    ordered by their digests. Groups are ordered bytewise, null first. Repeated rows are leaves
    each. Returns ``order``, the columns of ``keep``, the hex digests ``leaf``,
    ``subroot`` and ``root``, and ``steps``: level by level up to the root, the sibling's digest (null
    where a node has none) and whether it stands on the left. An empty table gives no rows.
    """
    folder = fresh_dir(rows.sparkSession, "manifest")
    kept = F.struct(F.col(order).alias("order"), *[F.col(c).alias(f"keep_{k}") for k, c in enumerate(keep)]).alias("kept")
    tree = F.when(F.col(group).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    leaves = rows.select(tree.alias("tree"), F.unhex(leaf_digest(columns)).alias("digest"), kept)
    leaves = _placed(leaves, ["kept.order", "digest"], f"{folder}/leaves")
    proofs, subroots = _prove(leaves, f"{folder}/groups")

    tops = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("digest")), ["group"], f"{folder}/top")
    upper, root = _prove(tops, f"{folder}/roots")
    tops = tops.join(upper, ["tree", "pos"]).join(root, "tree").select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("steps").alias("last")
    )
    tops = _stored(tops, folder, "tops")
    text = lambda name: F.lower(F.hex(name)).alias(name)
    found = leaves.withColumnRenamed("digest", "leaf").join(proofs, ["tree", "pos"]).join(tops, "tree")
    names = [F.col(f"kept.keep_{k}").alias(c) for k, c in enumerate(keep)]
    return found.select(F.col("kept.order").alias(order), *names, text("leaf"), text("subroot"), text("root"), F.concat("steps", "last").alias("steps"))


def fold(leaf: Column | str, steps: Column | str) -> Column:
    """The root that follows from a leaf's hex digest and its proof."""
    def up(node: Column, step: Column) -> Column:
        other = F.coalesce(F.lower(F.hex(step["digest"])), F.lit(""))
        return F.sha2(F.encode(F.when(step["left"], F.concat(other, node)).otherwise(F.concat(node, other)), "UTF-8"), 256)

    return F.aggregate(steps, F.col(leaf) if isinstance(leaf, str) else leaf, up)


def siblings_digest(steps: Column | str) -> Column:
    """Hex SHA-256 of a proof's sibling digests, level by level."""
    return F.sha2(F.encode(F.array_join(F.transform(steps, lambda s: F.lower(F.hex(s["digest"]))), ""), "UTF-8"), 256)
