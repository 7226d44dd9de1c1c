"""Position analytics for portfolios that follow the price screen.

The screen (prices, ranks, top picks) comes from the price export; the
portfolio side (lots held, cash contributions, the dates to evaluate) is
supplied by the caller as DataFrames:

* `lots`: one row per buy, with portfolio_id, credit_trade_id,
  credit_trade_date, ticker, credit_close_price, trade_units, trade_amount,
  process_used, debit_trade_id and debit_trade_date (NULL while open);
* `contributions`: portfolio_id, txn_id, txn_date, amount;
* `snapshots`: the (portfolio_id, trade_date) pairs to evaluate.

Every function evaluates all snapshots in one set-based pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import market, positions, trading, valuation
from ledgerloom.plans.market import landed_prices, ranks_from
from ledgerloom.sources.sinks import DayTable, job_folder
from ledgerloom.sources.tables import Tables

TRADES = "portfolio_id long, side string, ticker string, lot_id long, trade_date date, units long, price double"


class PositionBook:
    """The screen of one table folder plus the supplied portfolio tables."""

    def __init__(self, t: Tables, lots: DataFrame, contributions: DataFrame, snapshots: DataFrame,
                 universe: str = "all", picks: int = 5):
        self.t = t
        self.lots = lots
        self.contributions = contributions
        self.snapshots = snapshots
        self.prices = landed_prices(t)
        self.ranks = ranks_from(self.prices, t.instruments)
        self.top = (market.top_ranked(self.ranks, universe, picks)
                    .join(self.prices.select("ticker", "trade_date", "close_price"), ["ticker", "trade_date"]))

    def exits(self) -> DataFrame:
        typed = self.lots.join(self.t.instruments.select("ticker", "type", "category"), "ticker", "left")
        return positions.exit_signals(typed, self.snapshots, self.prices)

    def closed_lots(self) -> DataFrame:
        return positions.close_lots(self.lots, self.exits())

    def buy_candidates(self) -> DataFrame:
        return positions.buy_candidates(self.top, self.snapshots, self.closed_lots())

    def cash(self) -> DataFrame:
        buys = self.lots.select("portfolio_id", "ticker", F.col("credit_trade_date").alias("trade_date"),
                                F.col("trade_amount").alias("amount"),
                                (F.lit(positions.BUY_FIXED_CHARGE)
                                 + F.lit(positions.BUY_RATE_CHARGE) * F.col("trade_amount")).alias("charges"))
        first_exit = (self.exits().groupBy("portfolio_id", "credit_trade_id")
                      .agg(F.min_by(F.struct("trade_date", "proceeds", "charges", "tax"), "trade_date").alias("_e"))
                      .select("portfolio_id", "credit_trade_id", "_e.*"))
        return positions.cash_ledger(self.contributions, buys, first_exit)

    def size_orders(self) -> DataFrame:
        return positions.size_orders(self.buy_candidates(), self.closed_lots(), self.cash())

    def average_cost_basis(self) -> DataFrame:
        return positions.average_cost_basis(self.closed_lots())


def portfolio_history(spark: SparkSession, root: str) -> DataFrame:
    """Cash, open lots at market and money paid in of every stored portfolio on every trading day."""
    t = Tables(spark, root)
    prices = landed_prices(t)
    return valuation.portfolio_history(t.portfolios, prices, market.coverage_gate(prices), t.instruments)


class TradingBook:
    """The lots that trading days bought and sold, stored by day beside the portfolios that they started from.

    A day's trades follow from the stored portfolios and the trades of earlier days only, and replace the
    day's partition, so running a day twice changes nothing.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.bought = DayTable(spark, f"{state_dir}/bought")
        self.sold = DayTable(spark, f"{state_dir}/sold")
        self.postings = DayTable(spark, f"{state_dir}/postings")

    def lots(self, portfolios: DataFrame, before: dt.date | None = None) -> DataFrame:
        """All lots as they stood before a day, or stand now."""
        lots = valuation.flat_lots(portfolios)
        if not self.bought.exists() or not self.sold.exists():
            return lots
        earlier = F.lit(True) if before is None else F.col("day") < F.lit(before)
        lots = lots.unionByName(self.bought.read().filter(earlier).drop("day").select(*lots.columns))
        return self._closed(lots, self.sold.read().filter(earlier))

    @staticmethod
    def _closed(lots: DataFrame, sold: DataFrame) -> DataFrame:
        sales = sold.select("portfolio_id", "lot_id", F.col("sell_price").alias("_price"), F.col("sold_on").alias("_on"))
        return lots.join(sales, ["portfolio_id", "lot_id"], "left").select(
            *[c for c in lots.columns if c not in ("sell_price", "sold_on")],
            F.coalesce("sell_price", "_price").alias("sell_price"), F.coalesce("sold_on", "_on").alias("sold_on"))

    def run(self, t: Tables) -> DataFrame:
        """Trade on the newest passing date and return the day's trades: sales first, at the close before it."""
        prices = landed_prices(t)
        days = [r.trade_date for r in market.coverage_gate(prices).filter("passes").orderBy(F.desc("trade_date")).limit(2).collect()]
        if len(days) < 2:
            return t.portfolios.sparkSession.createDataFrame([], TRADES)
        day, earlier = days

        def closes(date: dt.date) -> DataFrame:
            return prices.filter((F.col("trade_date") == F.lit(date)) & F.col("close_price").isNotNull()).select(
                "ticker", F.col("close_price").cast("double").alias("close"))

        lots = self.lots(t.portfolios, day).filter(F.col("bought_on") < F.lit(day))
        today = t.portfolios.sparkSession.range(1).select(F.lit(day).alias("day"))
        self.sold.replace(trading.lots_to_sell(lots, t.instruments, closes(earlier), earlier).withColumn("day", F.lit(day)), today)
        sold = self.sold.read().filter(F.col("day") == F.lit(day)).drop("day")

        proceeds = valuation.with_net_proceeds(sold, t.instruments).select("portfolio_id", F.col("net_proceeds").alias("cash"))
        cash = (trading.cash_at(t.portfolios, lots, t.instruments, earlier).unionByName(proceeds)
                .groupBy("portfolio_id").agg(F.sum("cash").alias("cash")))
        ranks = ranks_from(prices, t.instruments).filter(F.col("trade_date") == F.lit(day))
        new = trading.lots_to_buy(t.portfolios, self._closed(lots, sold), ranks, closes(day), cash, day)
        self.bought.replace(new.withColumn("day", F.lit(day)), today)
        bought = self.bought.read().filter(F.col("day") == F.lit(day)).drop("day")

        amount = F.col("units") * F.col("buy_price")
        spent = bought.select("portfolio_id", "lot_id", F.lit("buy").alias("side"),
                              (-amount - valuation.BUY_FIXED - valuation.BUY_SHARE * amount).alias("cash"))
        earned = valuation.with_net_proceeds(sold, t.instruments).select(
            "portfolio_id", "lot_id", F.lit("sell").alias("side"), F.col("net_proceeds").alias("cash"))
        self.postings.replace(spent.unionByName(earned).withColumn("day", F.lit(day)), today)
        return sold.select("portfolio_id", F.lit("sell").alias("side"), "ticker", "lot_id", F.col("sold_on").alias("trade_date"),
                           "units", F.col("sell_price").alias("price")).unionByName(
            bought.select("portfolio_id", F.lit("buy").alias("side"), "ticker", F.lit(None).cast("long").alias("lot_id"),
                          F.col("bought_on").alias("trade_date"), "units", F.col("buy_price").alias("price")))


def trade_day(spark: SparkSession, root: str) -> DataFrame:
    """Trade for all stored portfolios on the newest day: sales at the close before it, then purchases."""
    return TradingBook(spark, job_folder(spark, "trading", root)).run(Tables(spark, root))
