"""A Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Rows are ranked within their group, and the rank's digits to the base `FAN_OUT`
say where a leaf hangs in the tree.  Inside bounded blocks the digits are
grouped away one after the other: each grouping hashes the digests of up to
eight nodes and nests the nodes below the new one.  The blocks' own digests
are the leaves of the next, much smaller round.  On the way back every nest is
unfolded level by level, and each node takes its siblings' digests along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.sinks import new_job_folder

FAN_OUT = 8
# Digits grouped away inside a block, which so holds FAN_OUT ** DIGITS leaves at most.
DIGITS = 4


def digest(*values: Column) -> Column:
    """Lower-case hex SHA-256 of the values, each as `-` if missing, else its UTF-8 length, `:` and itself."""
    def part(value: Column) -> Column:
        utf8 = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(utf8).cast("string"), F.lit(":"), utf8), F.lit("-"))
    return F.sha2(F.concat(*map(part, values)), 256)


def ranked(rows: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """Add `rank`, from 0 within each group in ascending order, missing values first, and the group's `nodes`.

    Rows are sorted over all tasks and numbered by their place in their task, so that no task holds a
    whole group.
    """
    spark = rows.sparkSession
    (rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted"))
    placed = spark.read.parquet(f"{folder}/sorted").withColumn("task", F.shiftright("at", 33))
    # Few rows: a group has one for each task that holds some of it, and tasks hold neighbouring groups.
    (placed.groupBy(group, "task").agg(F.count("*").alias("n"), F.min("at").alias("first"))
     .write.parquet(f"{folder}/places"))
    places = spark.read.parquet(f"{folder}/places")
    starts = places.groupBy(group).agg(
        F.sum("n").alias("nodes"), F.array_sort(F.collect_list(F.struct("task", "first", "n"))).alias("tasks"))
    starts = starts.select(F.col(group).alias("of"), "nodes", F.posexplode("tasks").alias("i", "t"), "tasks").select(
        "of", "nodes", F.col("t.task").alias("task_of"),
        F.expr("aggregate(slice(tasks, 1, i), 0L, (sum, x) -> sum + x.n) - t.first").alias("shift"))
    return (placed.join(starts, F.col(group).eqNullSafe(F.col("of")) & (F.col("task") == F.col("task_of")))
            .withColumn("rank", F.col("at") + F.col("shift")).drop("at", "task", "of", "task_of", "shift"))


def _roll_up(nodes: DataFrame) -> DataFrame:
    """Blocks (tree, nodes, rank, digest, below) of the nodes (tree, nodes, rank, digest, item).

    `nodes` counts the nodes of a tree's level.  A level of one node is the top; its block passes it on.
    """
    digits = [f"digit{i}" for i in range(DIGITS)]
    rows = nodes.select("tree", "nodes", F.expr(f"rank div {FAN_OUT ** DIGITS}").alias("block"), *[
        F.expr(f"rank div {FAN_OUT ** i} % {FAN_OUT}").alias(d) for i, d in enumerate(digits)],
        F.struct("digest", F.col("item").alias("below")).alias("node")).repartition("tree", "block")
    for i, digit in enumerate(digits):
        rows = (rows.groupBy("tree", "nodes", "block", *digits[i + 1:])
                .agg(F.array_sort(F.collect_list(F.struct(F.col(digit).alias("digit"), "node"))).alias("run"))
                .withColumn("run", F.col("run.node"))
                .withColumn("node", F.struct(
                    F.when(F.col("nodes") > FAN_OUT ** i, F.sha2(F.array_join("run.digest", ""), 256))
                    .otherwise(F.col("run")[0]["digest"]).alias("digest"), F.col("run").alias("below"))).drop("run"))
    return rows.select("tree", "nodes", F.col("block").alias("rank"), "node.digest", "node.below")


def _unfold(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """(tree, rank, digest, item, path, top) of the blocks' leaves; `above` has the blocks' own `path` and `top`.

    `path` lists the siblings' digests before and behind the node at each level, the lowest level first.
    """
    both = blocks.select("tree", "rank", F.struct("nodes", "below").alias("block"), F.lit(None).cast(
        above.schema["way"].dataType).alias("way")).unionByName(above.select("tree", "rank", "way"), allowMissingColumns=True)
    rows = both.groupBy("tree", "rank").agg(F.max_by("block", F.col("block").isNotNull()).alias("block"),
                                            F.max_by("way", F.col("way").isNotNull()).alias("way"))
    rows = rows.select("tree", "rank", "block.nodes", F.col("block.below").alias("run"), "way.top", "way.path")
    for i in reversed(range(DIGITS)):
        siblings = F.struct(F.expr("array_join(slice(run.digest, 1, i), '')").alias("before"),
                            F.expr(f"array_join(slice(run.digest, i + 2, {FAN_OUT}), '')").alias("behind"))
        rows = rows.select("*", F.posexplode("run").alias("i", "node")).select(
            "tree", (F.col("rank") * FAN_OUT + F.col("i")).alias("rank"), "nodes", "top",
            F.when(F.col("nodes") > FAN_OUT ** i, F.concat(F.array(siblings), "path")).otherwise(F.col("path")).alias("path"),
            "node.digest", F.col("node.below").alias("run"))
    return rows.select("tree", "rank", "digest", F.col("run").alias("item"), "path", "top")


class Forest:
    """One tree for each group of ranked leaves (tree, nodes, rank, digest, item), stored in `folder`."""

    def __init__(self, leaves: DataFrame, folder: str):
        self.rounds: list[DataFrame] = []
        most = leaves.agg(F.max("nodes")).first()[0] or 0
        while not self.rounds or most > 1:
            _roll_up(leaves).write.parquet(f"{folder}/{len(self.rounds)}")
            self.rounds.append(leaves.sparkSession.read.parquet(f"{folder}/{len(self.rounds)}"))
            most = -(-most // FAN_OUT ** DIGITS)
            leaves = self.rounds[-1].select("tree", F.ceil(F.col("nodes") / FAN_OUT ** DIGITS).alias("nodes"), "rank",
                                            "digest", F.lit(None).cast("int").alias("item"))
        self.tops = self.rounds[-1].select("tree", "digest")

    def proofs(self, tops: DataFrame) -> DataFrame:
        """(tree, rank, digest, item, path, top) of every leaf; `tops` has (tree, path) of each tree's top digest."""
        way = F.struct(F.col("digest").alias("top"), "path").alias("way")
        rows = tops.select("tree", F.lit(0).cast("long").alias("rank"), way)
        for blocks in reversed(self.rounds):
            rows = _unfold(blocks, rows).withColumn("way", F.struct("top", "path"))
        return rows.drop("way")


def build_manifest(docs: DataFrame, columns: list[str], key: str = "doc_id", group: str = "lang",
                   received: dict[str, str] | None = None) -> DataFrame:
    """Hash every row of `docs` into a tree for its group, the groups' tops into one root, and check each row.

    Returns the key, `leaf` (the digest of `columns`), `subroot` (of the group's tree), `root`,
    `proof_sha256` (the digest of all siblings' digests on the way to the root), `folded_root` and
    `verified`.  Leaves ascend by key, groups by name.  `received` names, for some of `columns`, other
    columns with the values that arrived: they are checked against the tree of the original ones.  Missing
    values have digests of their own, a missing group is a group, and rows with one key are told apart by
    their digest; equal rows are leaves of their own.  An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, new_job_folder(docs.sparkSession, "manifest")
    checked = [(received or {}).get(c, c) for c in columns]
    leaves = docs.select(F.col(group).alias("tree"), F.col(key).alias("key"), digest(*map(F.col, columns)).alias("digest"),
                         digest(*map(F.col, checked)).alias("checked"))
    trees = Forest(ranked(leaves, "tree", ["key", "digest"], f"{folder}/leaves").withColumn(
        "item", F.struct("key", "checked")), f"{folder}/trees")
    # The groups' tops are the leaves of one more tree.
    tops = trees.tops.select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "digest")
    upper = Forest(ranked(tops, "tree", ["group"], f"{folder}/groups").withColumn("item", F.struct("group")),
                   f"{folder}/upper")
    none = F.array().cast("array<struct<before: string, behind: string>>").alias("path")
    ways = upper.proofs(upper.tops.select("tree", "digest", none)).select(
        F.col("item.group").alias("tree"), "digest", "path", F.col("top").alias("root"))
    ways.write.parquet(f"{folder}/ways")
    ways = spark.read.parquet(f"{folder}/ways")
    root = ways.select("root").first()
    folded = F.expr("aggregate(path, item.checked, (below, s) -> sha2(concat(s.before, below, s.behind), 256))")
    siblings = F.expr("array_join(transform(path, s -> concat(s.before, s.behind)), '')")
    return trees.proofs(ways).select(
        F.col("item.key").alias(key), F.col("digest").alias("leaf"), F.col("top").alias("subroot"),
        F.lit(root and root[0]).alias("root"), F.sha2(siblings, 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
