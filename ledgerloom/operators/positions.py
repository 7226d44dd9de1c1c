"""Position analytics for a screened-ticker strategy: candidates, sizing, exits, lots and cash.

Each operator is one set-based pass over supplied tables for any number of
(portfolio_id, trade_date) snapshots at once; none feeds its output into
the next day, so there is no day loop.  Lots are one row per buy; a lot is
open while `debit_trade_id` is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AVERAGE_DOWN_FACTORS = {1: 0.95, 2: 0.90, 3: 0.85}   # price / cost-basis ceiling by lots already held
ORDERS_PER_DAY = 2
BASE_BUDGET = 50_000.0
BUDGET_GROWTH = 1.04
SPLITS_PER_LEVEL = 20
MAX_OPEN_LOTS = 1000
BUY_FIXED_CHARGE, BUY_RATE_CHARGE = 23.6, 0.0011872
SELL_FIXED_CHARGE, SELL_RATE_CHARGE = 45.135, 0.0010372
TARGET_FLOOR = 0.03
TARGET_STEP = 0.005
LONG_HOLD_DAYS = 366
TAX_LONG, TAX_EQUITY, TAX_OTHER = 0.125, 0.20, 0.35
MONEY = "decimal(28,10)"


def open_lots_at(lots: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Lots open at each (portfolio_id, trade_date) snapshot: bought on or before it and not yet sold."""
    s = snapshots.select("portfolio_id", F.col("trade_date").alias("as_of_date"))
    return (lots.join(s, "portfolio_id")
            .filter((F.col("credit_trade_date") <= F.col("as_of_date"))
                    & (F.col("debit_trade_date").isNull() | (F.col("debit_trade_date") > F.col("as_of_date")))))


def holdings(lots: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Open lot count and cost basis (sum amount / sum units) per portfolio, snapshot date and ticker."""
    return open_lots_at(lots, snapshots).groupBy("portfolio_id", F.col("as_of_date").alias("trade_date"), "ticker").agg(
        F.count(F.lit(1)).alias("open_lots"),
        F.try_divide(F.sum("trade_amount"), F.sum("trade_units")).alias("cost_basis"))


def buy_candidates(top: DataFrame, snapshots: DataFrame, lots: DataFrame,
                   orders_per_day: int = ORDERS_PER_DAY) -> DataFrame:
    """First-time buys and average-down candidates per snapshot, ordered by lots held then rank.

    `top` has (trade_date, ticker, gap_rank, close_price).  A ticker not held
    qualifies as '0. First Time'; with 1, 2 or 3 open lots it qualifies when
    the price is below 0.95, 0.90 or 0.85 x cost basis.
    """
    h = holdings(lots, snapshots)
    c = (snapshots.join(top, "trade_date")
         .join(h, ["portfolio_id", "trade_date", "ticker"], "left")
         .withColumn("open_lots", F.coalesce("open_lots", F.lit(0))))
    ceiling = F.when(F.col("open_lots") == 1, F.lit(AVERAGE_DOWN_FACTORS[1])) \
        .when(F.col("open_lots") == 2, F.lit(AVERAGE_DOWN_FACTORS[2])) \
        .when(F.col("open_lots") == 3, F.lit(AVERAGE_DOWN_FACTORS[3]))
    qualifies = (F.col("open_lots") == 0) | (F.col("close_price") < ceiling * F.col("cost_basis"))
    c = c.filter(F.coalesce(qualifies, F.lit(False))).withColumn(
        "process", F.when(F.col("open_lots") == 0, F.lit("0. First Time"))
        .otherwise(F.concat(F.col("open_lots").cast("string"), F.lit(". Average Down"))))
    w = Window.partitionBy("portfolio_id", "trade_date").orderBy("open_lots", "gap_rank", "ticker")
    c = c.withColumn("reco_no", F.row_number().over(w))
    return c.select("portfolio_id", "trade_date", "ticker", "gap_rank", "close_price", "open_lots", "cost_basis",
                    "process", F.concat(F.lit("RECO #"), F.col("reco_no").cast("string")).alias("reco"),
                    "reco_no", (F.col("reco_no") <= orders_per_day).alias("is_order"))


def size_orders(candidates: DataFrame, lots: DataFrame, cash: DataFrame, base: float = BASE_BUDGET) -> DataFrame:
    """Level, split, budget, units, amount and charges of each order, allowed within lot and cash limits.

    i = lots bought before the snapshot + order number - 1; level = i div 20 + 1;
    split = i mod 20 + 1; budget = base x 1.04^(level - 1); units = ceil(budget / price).
    The limits are tested per order, not cumulatively.
    """
    orders = candidates.filter("is_order")
    snaps = orders.select("portfolio_id", "trade_date").distinct()
    prior = (lots.join(snaps, "portfolio_id").filter(F.col("credit_trade_date") < F.col("trade_date"))
             .groupBy("portfolio_id", "trade_date").agg(
                 F.count(F.lit(1)).alias("prior_lots"),
                 F.count(F.when(F.col("debit_trade_id").isNull() | (F.col("debit_trade_date") > F.col("trade_date")),
                                F.lit(1))).alias("open_total")))
    balance = (cash.join(snaps, "portfolio_id").filter(F.col("txn_date") <= F.col("trade_date"))
               .groupBy("portfolio_id", "trade_date").agg(
                   (F.sum("amount") + F.sum("charges_taxes")).alias("cash")))
    o = (orders.join(prior, ["portfolio_id", "trade_date"], "left").join(balance, ["portfolio_id", "trade_date"], "left")
         .fillna(0, ["prior_lots", "open_total"]))
    i = F.col("prior_lots") + F.col("reco_no") - 1
    level = F.floor(i / SPLITS_PER_LEVEL) + 1
    budget = F.lit(base) * F.pow(F.lit(BUDGET_GROWTH), level - 1)
    price = F.col("close_price").cast("double")
    units = F.ceil(budget / price)
    amount = units * price
    return o.select(
        "portfolio_id", "trade_date", "ticker", "process", "reco",
        level.cast("int").alias("level"), (F.pmod(i, F.lit(SPLITS_PER_LEVEL)) + 1).cast("int").alias("split"),
        budget.alias("budget"), units.cast("long").alias("units"), amount.alias("amount"),
        (F.lit(BUY_FIXED_CHARGE) + F.lit(BUY_RATE_CHARGE) * amount).alias("charges"),
        ((F.col("open_total") <= MAX_OPEN_LOTS) & (F.coalesce("cash", F.lit(0.0)) > amount)).alias("allowed"),
    )


def exit_signals(lots: DataFrame, snapshots: DataFrame, prices: DataFrame) -> DataFrame:
    """Open lots whose return on the previous calendar day's close reaches their target.

    target = max(0.03, base - 0.005 x (floor(days / 60) + depth + floor(open lots / 20) - 1)),
    base 0.05 for ETFs, 0.06 NIFTY50, 0.07 NIFTYNEXT50, else 0.03.  Charges are
    45.135 + 0.0010372 x proceeds; tax on the gain is 12.5% beyond 366 days,
    else 20% for equity, else 35%.
    """
    open_ = open_lots_at(lots, snapshots)
    counts = open_.groupBy("portfolio_id", "as_of_date").agg(F.count(F.lit(1)).alias("_open"))
    prev = prices.select("ticker", F.date_add("trade_date", 1).alias("as_of_date"),
                         F.col("close_price").alias("prev_close"))
    j = open_.join(counts, ["portfolio_id", "as_of_date"]).join(prev, ["ticker", "as_of_date"])
    ret = F.col("prev_close").cast("double") / F.col("credit_close_price").cast("double") - 1
    days = F.datediff("as_of_date", "credit_trade_date")
    depth = F.coalesce(F.regexp_extract("process_used", r"^(\d+)", 1).cast("int"), F.lit(0))
    base = (F.when(F.col("type") == "ETF", F.lit(0.05)).when(F.col("category") == "NIFTY50", F.lit(0.06))
            .when(F.col("category") == "NIFTYNEXT50", F.lit(0.07)).otherwise(F.lit(TARGET_FLOOR)))
    target = F.greatest(F.lit(TARGET_FLOOR),
                        base - TARGET_STEP * (F.floor(days / 60) + depth + F.floor(F.col("_open") / 20) - 1))
    proceeds = F.col("trade_units") * F.col("prev_close").cast("double")
    gain = proceeds - F.col("trade_amount").cast("double")
    tax_rate = (F.when(days > LONG_HOLD_DAYS, F.lit(TAX_LONG)).when(F.col("type") == "EQUITY", F.lit(TAX_EQUITY))
                .otherwise(F.lit(TAX_OTHER)))
    out = j.select("portfolio_id", F.col("as_of_date").alias("trade_date"), "credit_trade_id", "ticker",
                   "prev_close", ret.alias("return"), target.alias("target"), days.alias("days_held"),
                   proceeds.alias("proceeds"),
                   (F.lit(SELL_FIXED_CHARGE) + F.lit(SELL_RATE_CHARGE) * proceeds).alias("charges"),
                   F.greatest(gain, F.lit(0.0)) * tax_rate)
    out = out.withColumnRenamed(out.columns[-1], "tax")
    return out.filter(F.col("return") >= F.col("target"))


def close_lots(lots: DataFrame, exits: DataFrame) -> DataFrame:
    """Stamp sell id (lot id + sell date) and sell date on lots closed by exit signals (first exit wins)."""
    first = exits.groupBy("portfolio_id", "credit_trade_id").agg(F.min("trade_date").alias("_sell"))
    j = lots.join(first, ["portfolio_id", "credit_trade_id"], "left")
    stamp = F.col("debit_trade_id").isNull() & F.col("_sell").isNotNull()
    return j.select(
        *[c for c in lots.columns if c not in ("debit_trade_id", "debit_trade_date")],
        F.when(stamp, F.concat_ws("_", F.col("credit_trade_id"), F.date_format("_sell", "yyyyMMdd")))
        .otherwise(F.col("debit_trade_id")).alias("debit_trade_id"),
        F.when(stamp, F.col("_sell")).otherwise(F.col("debit_trade_date")).alias("debit_trade_date"),
    )


def average_cost_basis(lots: DataFrame) -> DataFrame:
    """Pooled cost basis of the open lots of every ticker on each day it was bought.

    For each (portfolio, ticker, day) with a buy, every lot of that ticker
    open on that day (bought on or before it, not sold by then) gets
    cost_basis = sum of trade amounts / sum of units over those lots, and the
    greatest process label among them.  The trade price of each lot is kept.
    One row per buy day and open lot.
    """
    buys = lots.select("portfolio_id", "ticker", F.col("credit_trade_date").alias("basis_date")).distinct()
    held = (lots.join(buys, ["portfolio_id", "ticker"])
            .filter((F.col("credit_trade_date") <= F.col("basis_date"))
                    & (F.col("debit_trade_date").isNull() | (F.col("debit_trade_date") > F.col("basis_date")))))
    w = Window.partitionBy("portfolio_id", "ticker", "basis_date")
    return held.select(
        "portfolio_id", "basis_date", "ticker", "credit_trade_id", "credit_trade_date", "credit_close_price",
        "trade_units", "trade_amount",
        F.try_divide(F.sum("trade_amount").over(w), F.sum("trade_units").over(w)).alias("cost_basis"),
        F.max("process_used").over(w).alias("process_label"),
    )


def cash_ledger(contributions: DataFrame, buys: DataFrame, sells: DataFrame) -> DataFrame:
    """Cash postings (contributions, buys, sells) and each portfolio's balance = sum of both columns."""
    c = contributions.select("portfolio_id", "txn_id", "txn_date", F.lit("contribution").alias("txn_type"),
                             F.col("amount").cast(MONEY).alias("amount"), F.lit(0).cast(MONEY).alias("charges_taxes"))
    b = buys.select("portfolio_id", F.concat_ws("_", F.lit("buy"), "ticker", F.date_format("trade_date", "yyyyMMdd"))
                    .alias("txn_id"), F.col("trade_date").alias("txn_date"), F.lit("buy").alias("txn_type"),
                    (-F.col("amount")).cast(MONEY).alias("amount"), (-F.col("charges")).cast(MONEY).alias("charges_taxes"))
    s = sells.select("portfolio_id", F.concat_ws("_", F.lit("sell"), "credit_trade_id").alias("txn_id"),
                     F.col("trade_date").alias("txn_date"), F.lit("sell").alias("txn_type"),
                     F.col("proceeds").cast(MONEY).alias("amount"),
                     (-(F.col("charges") + F.col("tax"))).cast(MONEY).alias("charges_taxes"))
    postings = c.unionByName(b).unionByName(s)
    w = Window.partitionBy("portfolio_id").orderBy("txn_date", "txn_id").rowsBetween(Window.unboundedPreceding, 0)
    return postings.withColumn("cash", F.sum(F.col("amount") + F.col("charges_taxes")).over(w))
