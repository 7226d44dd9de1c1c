"""Account balances kept current from the money ledger read as a stream.

The ledger folder is read with Structured Streaming's file source and a
checkpoint, so a restart resumes after the last committed micro-batch and
nothing is read twice or lost.  Each micro-batch (`foreachBatch`):

1. adds its rows to the stored ledger rows (one row per ledger id, so a
   re-sent row or a replayed batch changes nothing);
2. finds the accounts it touches and recomputes their running and repaired
   balances in full from the stored rows: a late row changes every later
   balance of its account;
3. upserts the newest balance of each touched account into the balance
   table, keyed by account (a NULL app id is its own account value).

Tables are `VersionedTable`s, written before the batch commits, so a batch
that stops half-way is replayed and rewrites the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.columns import currency_match
from ledgerloom.operators import ledger
from ledgerloom.operators.current import distinct_ledger
from ledgerloom.operators.windows import null_safe_join
from ledgerloom.sources.sinks import VersionedTable
from ledgerloom.sources.tables import stream_table

LEDGER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("app_id", T.StringType()), T.StructField("currency", T.StringType()),
    T.StructField("change", T.DoubleType()), T.StructField("reason", T.StringType()),
    T.StructField("txn_id", T.StringType()), T.StructField("ref_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("prev", T.DoubleType()),
    T.StructField("next", T.DoubleType()),
])
ROW_COLUMNS = ["id", "user_id", "app_id", "currency", "change", "reason", "created_at"]


class BalanceStream:
    """Stored ledger rows and the per-account balance table under one state folder."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.rows = VersionedTable(spark, f"{self.state_dir}/ledger_rows")
        self.balances = VersionedTable(spark, f"{self.state_dir}/balances")

    def apply_batch(self, batch: DataFrame, batch_id: int | None = None) -> None:
        # Land the micro-batch as files first (a replayed batch overwrites the same folder), then work
        # from the job's own session: the micro-batch session runs without adaptive execution.
        staged = f"{self.state_dir}/incoming/batch-{batch_id if batch_id is not None else 'manual'}"
        batch.select(*ROW_COLUMNS).write.mode("overwrite").parquet(staged)
        incoming = self.spark.read.parquet(staged)
        fresh = distinct_ledger(incoming)
        stored = self.rows.read()
        rows = fresh if stored is None else stored.unionByName(fresh.join(stored.select("id"), "id", "left_anti"))
        account_rows = rows = self.rows.write(rows)
        touched = incoming.select("user_id", "app_id", currency_match("currency").alias("currency_match")).distinct()
        if stored is not None:  # else every stored row is of a touched account
            account_rows = null_safe_join(
                rows.withColumn("currency_match", currency_match("currency")), touched, ledger.ACCOUNT, "left_semi"
            ).drop("currency_match")
        rb = ledger.running_balance(account_rows, distinct=True)
        latest = ledger.latest_account_balances(rb, ledger.impute_overdrafts(rb))
        old = self.balances.read()
        if old is None:
            self.balances.write(latest)
        else:
            kept = null_safe_join(old, touched, ledger.ACCOUNT, "left_anti")
            self.balances.write(kept.unionByName(latest))

    def run(self, ledger_path: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
        """Process every file now in the ledger table (available-now trigger) and return the balance table.

        `ledger_path` is the table's folder of part files, or its only file.
        """
        rows = stream_table(self.spark, ledger_path, LEDGER_SCHEMA, files_per_batch)
        query = (rows.writeStream
                 .foreachBatch(self.apply_batch)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
        return self.balances.read()
