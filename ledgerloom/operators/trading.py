"""One trading day of all portfolios: which open lots are sold, and what is bought with the cash.

Lots are rows of (portfolio_id, lot_id, ticker, units, buy_price, bought_on,
depth, sell_price, sold_on), where `depth` counts the ticker's lots that were
open when the lot was bought.  All portfolios are worked on in one pass, and
windows hold no more than a portfolio's few candidates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.valuation import BUY_FIXED, BUY_SHARE, with_net_proceeds

# Least return of a sale by type or category; all others need the floor.
TARGETS = {"ETF": 0.05, "NIFTY50": 0.06, "NIFTYNEXT50": 0.07}
FLOOR, STEP = 0.03, 0.005
# Days held and lots open that each take a step off the target.
STEP_DAYS, STEP_LOTS = 60, 20
# How far below its mean price a ticker must be to be bought again, by the number of its open lots.
AGAIN_BELOW = {1: 0.95, 2: 0.90, 3: 0.85}
PICKS, BUYS_A_DAY = 5, 2
# Orders grow by this factor with every so many lots ever bought.
ORDER_GROWTH, GROWTH_LOTS = 1.04, 20


def _holdings(lots: DataFrame) -> DataFrame:
    """Open lots, their mean price and greatest depth per portfolio and ticker."""
    return lots.filter("sold_on IS NULL").groupBy("portfolio_id", "ticker").agg(
        F.count("*").alias("held"), (F.sum(F.col("units") * F.col("buy_price")) / F.sum("units")).alias("mean_price"),
        F.max("depth").alias("deepest"))


def lots_to_sell(lots: DataFrame, instruments: DataFrame, closes: DataFrame, day: dt.date) -> DataFrame:
    """The open lots that reach their target at `day`'s closes (ticker, close), with sell_price and sold_on set."""
    open_lots = lots.filter("sold_on IS NULL").drop("sell_price", "sold_on")
    counts = open_lots.groupBy("portfolio_id").agg(F.count("*").alias("open_lots"))
    kinds = instruments.select("ticker", F.when(F.col("type") == "ETF", "ETF").otherwise(F.col("category")).alias("kind"))
    base = F.create_map(*[F.lit(v) for pair in TARGETS.items() for v in pair])[F.col("kind")]
    steps = (F.floor(F.date_diff(F.lit(day), "bought_on") / STEP_DAYS) + F.col("deepest")
             + F.floor(F.col("open_lots") / STEP_LOTS) - 1)
    target = F.coalesce(F.greatest(F.lit(FLOOR), base - STEP * steps), F.lit(FLOOR))
    rows = (open_lots.join(_holdings(lots), ["portfolio_id", "ticker"]).join(counts, "portfolio_id")
            .join(closes, "ticker").join(kinds, "ticker", "left"))
    return rows.filter(F.col("close") / F.col("mean_price") - 1 >= target).select(
        *open_lots.columns, F.col("close").alias("sell_price"), F.lit(day).alias("sold_on"))


def cash_at(portfolios: DataFrame, lots: DataFrame, instruments: DataFrame, day: dt.date) -> DataFrame:
    """(portfolio_id, cash) after all contributions, purchases and sales up to `day`, with charges and tax."""
    priced = with_net_proceeds(lots, instruments)
    parts = [
        portfolios.select("portfolio_id", F.explode("contributions").alias("c")).select(
            "portfolio_id", F.col("c.paid_on").alias("on"), F.col("c.amount").alias("cash")),
        priced.select("portfolio_id", F.col("bought_on").alias("on"),
                      (-F.col("amount") - BUY_FIXED - BUY_SHARE * F.col("amount")).alias("cash")),
        priced.filter("sold_on IS NOT NULL").select("portfolio_id", F.col("sold_on").alias("on"),
                                                    F.col("net_proceeds").alias("cash"))]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("on") <= F.lit(day))
    return rows.groupBy("portfolio_id").agg(F.sum("cash").alias("cash"))


def lots_to_buy(portfolios: DataFrame, lots: DataFrame, ranks: DataFrame, closes: DataFrame, cash: DataFrame,
                day: dt.date) -> DataFrame:
    """New lots, bought at `day`'s closes among the day's best-ranked tickers of each portfolio's universe.

    `lots` are those after the day's sales, `ranks` the day's rows of `market.rank_universes`.
    """
    best = Window.partitionBy("universe").orderBy("gap_rank", "ticker")
    top = ranks.withColumn("slot", F.row_number().over(best)).filter(F.col("slot") <= PICKS).select(
        "universe", "ticker", "gap_rank")
    bought = lots.groupBy("portfolio_id").agg(F.count("*").alias("lots_ever"))
    held = F.coalesce("held", F.lit(0))
    below = F.create_map(*[F.lit(v) for pair in AGAIN_BELOW.items() for v in pair])[held.cast("int")]
    wanted = (portfolios.select("portfolio_id", "universe", "base_amount").join(top, "universe").join(closes, "ticker")
              .join(_holdings(lots), ["portfolio_id", "ticker"], "left").withColumn("depth", held.cast("int"))
              .filter((F.col("depth") == 0) | (F.col("close") < below * F.col("mean_price"))))
    order = Window.partitionBy("portfolio_id").orderBy("depth", "gap_rank", "ticker")
    orders = wanted.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= BUYS_A_DAY)
    orders = orders.join(bought, "portfolio_id", "left").join(cash, "portfolio_id", "left")
    growth = F.pow(F.lit(ORDER_GROWTH), F.floor((F.coalesce("lots_ever", F.lit(0)) + F.col("n") - 1) / GROWTH_LOTS))
    units = F.ceil(F.col("base_amount") * growth / F.col("close")).cast("long")
    return (orders.withColumn("units", units).filter(F.col("units") * F.col("close") < F.coalesce("cash", F.lit(0.0)))
            .select("portfolio_id", F.xxhash64("portfolio_id", "ticker", F.lit(day)).alias("lot_id"), "ticker", "units",
                    F.col("close").alias("buy_price"), F.lit(day).alias("bought_on"), "depth",
                    F.lit(None).cast("double").alias("sell_price"), F.lit(None).cast("date").alias("sold_on")))
