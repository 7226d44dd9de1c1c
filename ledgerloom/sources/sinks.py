"""Keyed writes over plain Parquet.

Parquet has no MERGE, so every keyed write computes the new table state as a
DataFrame (anti-join + union) and writes it to a fresh version folder.  A
small manifest file names the live version and is replaced last, so a job
that stops half-way leaves the previous state readable and can be re-run.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import row_hash


def state_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (required for jobs that persist state)."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session may keep state on its own disk; a cluster must name a shared folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-state-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that persist tables need a shared folder")
    return root


def new_job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint folder."""
    return f"{state_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, job: str, root: str) -> str:
    """The stable state folder of `job` over the source folder `root`."""
    tag = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{state_root(spark).rstrip('/')}/{job}/{tag}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever file system the path names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether the path names a single file."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(where) and files.getFileStatus(where).isFile()


def write_table(df: DataFrame, location: str, mode: str = "overwrite",
                partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> None:
    """Replace or append a Parquet table, optionally laid out by partition columns."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)


class VersionedTable:
    """A Parquet table stored as immutable numbered versions plus an append-only manifest.

    Writes never touch the folder being read, so a table can be rewritten
    from itself (upserts).  The manifest row naming a new version is appended
    only after that version is fully written, so a stopped job leaves the
    previous version live and the job can simply be run again.  Everything
    goes through Spark's readers and writers, so the folder may be on any
    Hadoop-compatible file system.
    """

    def __init__(self, spark: SparkSession, location: str, schema=None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema

    @property
    def _manifest(self) -> str:
        return f"{self.location}/_manifest"

    def current_version(self) -> int | None:
        if not path_exists(self.spark, self._manifest):
            return None
        versions = self.spark.read.json(self._manifest, schema="version long", mode="FAILFAST")
        newest = versions.agg(F.max("version")).first()[0]
        return None if newest is None else int(newest)

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame | None:
        v = self.current_version()
        if v is None:
            if self.schema is None:
                return None
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(f"{self.location}/v{v:06d}")

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        v = (self.current_version() or 0) + 1
        target = f"{self.location}/v{v:06d}"
        write_table(df, target, "overwrite", partition_by)
        (self.spark.createDataFrame([(v,)], "version long")
         .coalesce(1).write.mode("append").json(self._manifest))
        return self.spark.read.parquet(target)


class DayTable:
    """A Parquet table partitioned by `parts`, the last of them a day, whose partitions are replaced whole.

    Files of other partitions stay as they are.  A replacement that stops half-way leaves each partition
    either old or new, and is simply run again.
    """

    def __init__(self, spark: SparkSession, location: str, parts: tuple[str, ...] = ("day",)):
        self.spark = spark
        self.location = location.rstrip("/")
        self.parts = list(parts)

    def exists(self) -> bool:
        return path_exists(self.spark, self.location)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.location).filter("_row").drop("_row")

    def replace(self, rows: DataFrame, partitions: DataFrame) -> None:
        """Let the listed partitions hold just `rows`, which must all belong to them and not come from this table.

        Each partition also gets a row of its own, so that one that is left without rows is replaced, too.
        """
        marks = partitions.select(*self.parts)
        if not self.exists():
            # A table without rows can be read, too.
            marks = marks.unionByName(self.spark.range(1).select(
                *[F.lit("1970-01-01").cast(marks.schema[p].dataType).alias(p) for p in self.parts]))
        marks = marks.distinct().withColumn("_row", F.lit(False))
        (rows.withColumn("_row", F.lit(True)).unionByName(marks, allowMissingColumns=True)
         .hint("rebalance", *self.parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.parts).parquet(self.location))


    def upsert(self, rows: DataFrame, touched: DataFrame, keys: list[str], time: str = "created_at") -> None:
        """Let `rows` stand for the touched keys; only days that lose or gain a row are written.

        `rows` and `touched` must be stored elsewhere, as they are read several times.
        """
        day = F.coalesce(F.to_date(time), F.lit("1970-01-01").cast("date"))
        rows = rows.withColumn("day", day)
        days = rows.select("day")
        if self.exists():
            old = self.read()
            days = VersionedTable(self.spark, f"{self.location}-days").write(
                old.join(touched, keys, "left_semi").select("day").unionByName(days).distinct())
            kept = old.join(days, "day", "left_semi").join(touched, keys, "left_anti")
            rows = VersionedTable(self.spark, f"{self.location}-changes").write(kept.unionByName(rows))
        self.replace(rows, days)


def one_row_per_key(batch: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the last row of each key by `order` (a total order makes the pick deterministic)."""
    w = Window.partitionBy(*keys).orderBy(*[o.desc() for o in order])
    return batch.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def upsert_by_key(target: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows replace target rows with the same key; other batch rows are inserted."""
    if target is None:
        return batch
    kept = target.join(batch.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def upsert_changed(target: DataFrame | None, batch: DataFrame, keys: list[str],
                   compare: list[str], stamp: Column) -> DataFrame:
    """Keyed upsert that restamps `inserted_at` only where a compared value differs (NULL-safe).

    Returns the full new table with an `action` column: insert, update or unchanged.
    """
    b = batch.withColumn("inserted_at", stamp)
    if target is None:
        return b.withColumn("action", F.lit("insert"))
    t = target.select(*keys, *compare, "inserted_at")
    t_cols = [F.col(f"t.{c}").alias(f"_t_{c}") for c in compare] + [F.col("t.inserted_at").alias("_t_ins")]
    joined = b.alias("b").join(t.alias("t"), keys, "full").select(
        *[F.col(k) for k in keys],
        *[F.col(f"b.{c}").alias(c) for c in compare],
        F.col("b.inserted_at").alias("_b_ins"),
        *t_cols,
        F.col("b.inserted_at").isNotNull().alias("_in_batch"),
        F.col("t.inserted_at").isNotNull().alias("_in_target"),
    )
    same = None
    for c in compare:
        eq = F.col(c).eqNullSafe(F.col(f"_t_{c}"))
        same = eq if same is None else same & eq
    action = (
        F.when(~F.col("_in_target"), F.lit("insert"))
        .when(~F.col("_in_batch"), F.lit("unchanged"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    out = joined.withColumn("action", action).select(
        *keys,
        *[F.when(F.col("_in_batch"), F.col(c)).otherwise(F.col(f"_t_{c}")).alias(c) for c in compare],
        F.when(F.col("action") == "unchanged", F.col("_t_ins")).otherwise(F.col("_b_ins")).alias("inserted_at"),
        "action",
    )
    return out


def append_new_versions(history: DataFrame | None, current: DataFrame, hash_col: str = "row_hash") -> DataFrame:
    """Rows of `current` (hashed over all columns) whose hash is not yet in `history`."""
    hashed = current.withColumn(hash_col, row_hash(current.columns)).dropDuplicates([hash_col])
    if history is None:
        return hashed
    return hashed.join(history.select(hash_col), hash_col, "left_anti")
