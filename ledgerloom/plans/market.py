"""Price-screener jobs: parse the export, land prices, and refresh extremes, statistics, gate and ranks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import market
from ledgerloom.sources.sinks import VersionedTable, new_job_folder, upsert_changed
from ledgerloom.sources.tables import Tables


def read_price_export(t: Tables) -> DataFrame:
    """The raw export with each row's file and row position (so 'last in the file' is well defined)."""
    return t.price_sheet.select("TICKER", "DATE1", "CLOSEPRICE", "VOLUME",
                                F.col("_metadata.file_path").alias("_file"),
                                F.col("_metadata.row_index").alias("_row"))


def landed_prices(t: Tables) -> DataFrame:
    return market.accepted_prices(market.parse_price_sheet(read_price_export(t)))


def ingest_price_sheet(spark: SparkSession, root: str) -> DataFrame:
    return landed_prices(Tables(spark, root))


def trailing_extremes(spark: SparkSession, root: str) -> DataFrame:
    return market.trailing_extremes(landed_prices(Tables(spark, root)))


def price_signals(spark: SparkSession, root: str) -> DataFrame:
    return market.price_signals(market.trailing_extremes(landed_prices(Tables(spark, root))))


def rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    return market.rolling_stats(landed_prices(Tables(spark, root)))


def coverage_gate(spark: SparkSession, root: str) -> DataFrame:
    return market.coverage_gate(landed_prices(Tables(spark, root)))


def ranks_from(prices: DataFrame, instruments: DataFrame) -> DataFrame:
    return market.rank_universes(prices, market.rolling_stats(prices), market.coverage_gate(prices), instruments)


def rank_universes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ranks_from(landed_prices(t), t.instruments)


def top_ranked(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return market.top_ranked(ranks_from(landed_prices(t), t.instruments))


class MarketScreen:
    """The whole screening job over a state folder.

    Tables: prices (upserted; only changed rows restamped), rejected sheet
    rows, extremes, statistics, gate and ranks.  Every table is written
    before the next step reads it, so results persist even if a later step
    fails, and a re-run after a stop recomputes from the stored prices.
    Ranks are recomputed for every date on or after the earliest changed
    price (any trailing window that could include it); other dates keep
    their stored ranks.  That date is stored before the prices are and
    cleared after the ranks are, so a stopped run's changes are not lost.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.prices = VersionedTable(spark, f"{state_dir}/prices")
        self.rejected = VersionedTable(spark, f"{state_dir}/rejected")
        self.extremes = VersionedTable(spark, f"{state_dir}/extremes")
        self.stats = VersionedTable(spark, f"{state_dir}/stats")
        self.gate = VersionedTable(spark, f"{state_dir}/gate")
        self.ranks = VersionedTable(spark, f"{state_dir}/ranks")
        self.pending = VersionedTable(spark, f"{state_dir}/pending", "changed_from date")

    def _pending_from(self, *dates: dt.date | None) -> dt.date | None:
        """Store and return the earliest of the dates from which ranks are to be recomputed."""
        first = min((d for d in dates if d is not None), default=None)
        self.pending.write(self.spark.createDataFrame([(first,)], self.pending.schema))
        return first

    def run(self, t: Tables, now: dt.datetime | None = None) -> dict:
        now = now or dt.datetime(2000, 1, 1)
        parsed = market.parse_price_sheet(read_price_export(t))
        self.rejected.write(market.rejected_rows(parsed))
        batch = market.accepted_prices(parsed)
        merged = upsert_changed(self.prices.read(), batch, ["ticker", "trade_date"], ["close_price", "volume"],
                                F.lit(now).cast("timestamp_ntz"))
        before = self.pending.read().agg(F.min("changed_from")).first()[0]
        changed = merged.filter(F.col("action") != "unchanged").agg(F.min("trade_date")).first()[0]
        changed_from = self._pending_from(before, changed)
        prices_full = self.prices.write(merged)
        counts = {r["action"]: r["n"] for r in prices_full.groupBy("action").agg(F.count(F.lit(1)).alias("n"))
                  .collect()}
        prices = prices_full.select("ticker", "trade_date", "close_price", "volume")
        if changed_from is None and self.ranks.exists():
            return {"counts": counts, "ranks": self.ranks.read()}
        self.extremes.write(market.trailing_extremes(prices))
        stats = self.stats.write(market.rolling_stats(prices))
        gate = self.gate.write(market.coverage_gate(prices))
        fresh = market.rank_universes(prices, stats, gate, t.instruments)
        old = self.ranks.read()
        if old is not None and changed_from is not None:
            fresh = (old.filter(F.col("trade_date") < F.lit(changed_from))
                     .unionByName(fresh.filter(F.col("trade_date") >= F.lit(changed_from))))
        ranks = self.ranks.write(fresh)
        self._pending_from(None)
        return {"counts": counts, "ranks": ranks}


def market_screen(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole screen into a fresh state folder and return the published rank table."""
    job = MarketScreen(spark, new_job_folder(spark, "market-screen"))
    return job.run(Tables(spark, root))["ranks"]
