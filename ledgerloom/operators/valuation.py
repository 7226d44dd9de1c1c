"""Daily value of stored portfolios: cash after charges and tax, and open lots at market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Charges: a fixed part and a share of the traded amount.
BUY_FIXED, BUY_SHARE = 23.6, 0.0011872
SELL_FIXED, SELL_SHARE = 45.135, 0.0010372
# Tax on a gain: long holdings, then equities, then all else.
LONG_DAYS, LONG_TAX, EQUITY_TAX, OTHER_TAX = 366, 0.125, 0.20, 0.35


def flat_lots(portfolios: DataFrame) -> DataFrame:
    """One row per stored lot; exact repeats count once."""
    return portfolios.select("portfolio_id", F.explode(F.array_distinct("lots")).alias("lot")).select("portfolio_id", "lot.*")


def with_net_proceeds(lots: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add each lot's `amount` and `net_proceeds`, what its sale brought after charges and tax."""
    equity = instruments.select("ticker", ((F.col("type") == "EQUITY") | (F.col("category") == "EQUITY")).alias("equity"))
    amount, proceeds = F.col("units") * F.col("buy_price"), F.col("units") * F.col("sell_price")
    tax = (F.when(F.date_diff("sold_on", "bought_on") > LONG_DAYS, LONG_TAX)
           .when(F.coalesce("equity", F.lit(False)), EQUITY_TAX).otherwise(OTHER_TAX))
    net = proceeds - SELL_FIXED - SELL_SHARE * proceeds - tax * F.greatest(proceeds - amount, F.lit(0.0))
    return lots.join(equity, "ticker", "left").withColumn("amount", amount).withColumn(
        "net_proceeds", F.when(F.col("sold_on").isNotNull(), F.coalesce(net, F.lit(0.0)))).drop("equity")


def portfolio_history(portfolios: DataFrame, prices: DataFrame, gate: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row per portfolio and passing trade date from its opening on.

    Changes of cash and holdings count from the first passing date on or after
    their own.  Holdings are kept per ticker and stretch of days between two
    changes, and meet each day's price once.
    """
    days = gate.filter("passes").select("trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("day"))

    def from_day(rows: DataFrame, date: str) -> DataFrame:
        """Add `day`, the number of the first passing date on or after `date`; rows after the last one go."""
        dates = rows.select(date).distinct()
        number = dates.join(days, F.col("trade_date") >= F.col(date)).groupBy(date).agg(F.min("day").alias("day"))
        return rows.join(number, date)

    opened = from_day(portfolios.select("portfolio_id", "opened_on"), "opened_on").select(
        "portfolio_id", F.col("day").alias("first_day"))
    lots = with_net_proceeds(flat_lots(portfolios), instruments)
    bought = from_day(lots, "bought_on").select(
        "portfolio_id", "ticker", "day", F.lit(1).alias("lots"), "units", "amount",
        (-F.col("amount") - BUY_FIXED - BUY_SHARE * F.col("amount")).alias("cash"), F.lit(0.0).alias("paid_in"))
    sold = from_day(lots.filter("sold_on IS NOT NULL"), "sold_on").select(
        "portfolio_id", "ticker", "day", F.lit(-1).alias("lots"), (-F.col("units")).alias("units"),
        (-F.col("amount")).alias("amount"), F.col("net_proceeds").alias("cash"), F.lit(0.0).alias("paid_in"))
    paid = portfolios.select("portfolio_id", F.explode("contributions").alias("c")).select(
        "portfolio_id", F.col("c.paid_on").alias("paid_on"), F.col("c.amount").alias("cash"))
    paid = from_day(paid, "paid_on").select(
        "portfolio_id", F.lit(None).cast("string").alias("ticker"), "day", F.lit(0).alias("lots"),
        F.lit(0).cast("long").alias("units"), F.lit(0.0).alias("amount"), "cash", F.col("cash").alias("paid_in"))
    changes = (bought.unionByName(sold).unionByName(paid).join(opened, "portfolio_id")
               .withColumn("day", F.greatest("day", "first_day")))

    last = days.agg(F.max("day")).first()[0] or 0
    portfolio_days = opened.select("portfolio_id", F.explode(F.sequence("first_day", F.lit(last))).alias("day")).join(
        days, "day")
    daily = changes.groupBy("portfolio_id", "day").agg(*[F.sum(c).alias(c) for c in ("lots", "cash", "paid_in")])
    so_far = Window.partitionBy("portfolio_id").orderBy("day")
    cash = portfolio_days.join(daily, ["portfolio_id", "day"], "left").select(
        "portfolio_id", "trade_date", "day",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("lots", "cash", "paid_in")])

    market = _market_values(changes, last, _latest_prices(prices, days, last))
    rows = cash.join(market, ["portfolio_id", "day"], "left").withColumn(
        "market_value", F.coalesce("market_value", F.lit(0.0)))
    return rows.select("portfolio_id", "trade_date", F.col("lots").cast("long").alias("open_lots"), "paid_in", "cash",
                       "market_value", (F.col("cash") + F.col("market_value")).alias("total_value"))


def _latest_prices(prices: DataFrame, days: DataFrame, last: int) -> DataFrame:
    """Each ticker's latest known close on every passing date from its first close on."""
    known = prices.filter("close_price IS NOT NULL").select("ticker", "trade_date", F.col("close_price").cast("double"))
    both = known.withColumn("day", F.lit(None).cast("int")).unionByName(
        known.select("ticker").distinct().withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(last)))).join(
            days, "day").select("ticker", "trade_date", F.lit(None).cast("double").alias("close_price"), "day"))
    # A date's own close comes before the date is valued.
    w = Window.partitionBy("ticker").orderBy("trade_date", F.col("day").asc_nulls_first())
    return (both.withColumn("close", F.last("close_price", ignorenulls=True).over(w))
            .filter("day IS NOT NULL AND close IS NOT NULL").select("ticker", "day", "close"))


def _market_values(changes: DataFrame, last: int, latest: DataFrame) -> DataFrame:
    """Value of all open lots per portfolio and day; lots without a known price count as they were bought."""
    held = (changes.filter("ticker IS NOT NULL").groupBy("portfolio_id", "ticker", "day")
            .agg(F.sum("units").alias("units"), F.sum("amount").alias("amount")))
    so_far = Window.partitionBy("portfolio_id", "ticker").orderBy("day")
    stretches = held.select(
        "portfolio_id", "ticker", F.col("day").alias("from_day"), F.lead("day").over(so_far).alias("next_day"),
        F.sum("units").over(so_far).alias("units"), F.sum("amount").over(so_far).alias("amount")).filter("units != 0")
    each = stretches.withColumn("day", F.explode(F.sequence(
        F.col("from_day"), F.coalesce(F.col("next_day") - 1, F.lit(last)))))
    return (each.join(latest, ["ticker", "day"], "left").groupBy("portfolio_id", "day")
            .agg(F.sum(F.coalesce(F.col("units") * F.col("close"), F.col("amount"))).alias("market_value")))
