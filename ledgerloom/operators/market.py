"""Daily price screener: sheet parsing, trailing extremes, rolling statistics, coverage gate and ranks.

All per-ticker statistics are window functions partitioned by ticker and
ordered by trade date; cross-sectional ranks are windows partitioned by
(trade_date, universe).  Both partition keys spread evenly and are bounded
by trading days and tickers, not by history length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRICE = "decimal(18,2)"
ROLLING_WINDOWS = (20, 50, 100)
MIN_VOLUME = 100_000
COVERAGE_RATIO = 0.9

# Ranking universes: name -> membership test on the instrument's (type, category).
UNIVERSES = (
    ("all", None),
    ("etf_equity", "type = 'ETF' AND category = 'EQUITY'"),
    ("etf_metal", "type = 'ETF' AND category IN ('GOLD', 'SILVER')"),
    ("etf_any", "type = 'ETF'"),
    ("nifty50", "category = 'NIFTY50'"),
    ("niftynext50", "category = 'NIFTYNEXT50'"),
    ("both_indices", "category IN ('NIFTY50', 'NIFTYNEXT50')"),
    ("etf_equity_and_indices",
     "(type = 'ETF' AND category = 'EQUITY') OR category IN ('NIFTY50', 'NIFTYNEXT50')"),
)


def parse_price_sheet(sheet: DataFrame) -> DataFrame:
    """Typed daily prices with a `reject` flag, keeping the raw text and the row's place in the export.

    `sheet` has TICKER, DATE1, CLOSEPRICE, VOLUME as text plus `_file` and
    `_row` (file path and row index).  Empty or zero price and volume become
    NULL; a row is rejected when the ticker is empty or the date, a non-empty
    price or a non-empty volume does not parse.
    """
    t = F.trim(F.col("TICKER"))
    d = F.trim(F.col("DATE1"))
    p = F.trim(F.col("CLOSEPRICE"))
    v = F.trim(F.col("VOLUME"))
    date = F.try_to_date(d, "d-MMM-yyyy")
    price_num = F.expr("try_cast(trim(CLOSEPRICE) AS DECIMAL(38,10))")
    vol_num = F.expr("try_cast(trim(VOLUME) AS BIGINT)")
    bad = ((t.isNull() | (t == "")) | date.isNull()
           | ((F.coalesce(p, F.lit("")) != "") & price_num.isNull())
           | ((F.coalesce(v, F.lit("")) != "") & vol_num.isNull()))
    price = F.when(price_num != 0, F.round(price_num, 2).cast(PRICE))
    volume = F.when(vol_num != 0, vol_num)
    return sheet.select(
        t.alias("ticker"), date.alias("trade_date"), price.alias("close_price"), volume.alias("volume"),
        bad.alias("rejected"), F.col("TICKER").alias("raw_ticker"), F.col("DATE1").alias("raw_date"),
        F.col("CLOSEPRICE").alias("raw_price"), F.col("VOLUME").alias("raw_volume"), "_file", "_row")


def accepted_prices(parsed: DataFrame) -> DataFrame:
    """One price per (ticker, trade_date): among repeats, the row appearing last in the export wins."""
    ok = parsed.filter(~F.col("rejected"))
    last = ok.groupBy("ticker", "trade_date").agg(
        F.max_by(F.struct("close_price", "volume"), F.struct("_file", "_row")).alias("_v"))
    return last.select("ticker", "trade_date", F.col("_v.close_price").alias("close_price"),
                       F.col("_v.volume").alias("volume"))


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("rejected")).select("raw_ticker", "raw_date", "raw_price", "raw_volume", "_file",
                                                   "_row")


def trailing_extremes(prices: DataFrame) -> DataFrame:
    """Highest and lowest close over the trailing calendar year (each with its earliest date)."""
    frame = ("OVER (PARTITION BY ticker ORDER BY trade_date "
             "RANGE BETWEEN INTERVAL 1 YEAR PRECEDING AND CURRENT ROW)")
    hi = F.expr(f"min(CASE WHEN close_price IS NOT NULL THEN struct(-close_price AS k, trade_date AS d) END) {frame}")
    lo = F.expr(f"min(CASE WHEN close_price IS NOT NULL THEN struct(close_price AS k, trade_date AS d) END) {frame}")
    e = prices.select("ticker", "trade_date", "close_price", hi.alias("_hi"), lo.alias("_lo"))
    return e.select(
        "ticker", "trade_date", "close_price",
        (-F.col("_hi.k")).cast(PRICE).alias("high_close"), F.col("_hi.d").alias("high_date"),
        F.col("_lo.k").cast(PRICE).alias("low_close"), F.col("_lo.d").alias("low_date"),
    )


def price_signals(extremes: DataFrame) -> DataFrame:
    """Bounce-off-low and below-high flags in exact decimal arithmetic with SQL NULL logic."""
    c = F.col("close_price")
    boh = (F.col("low_date") > F.col("high_date")) & (c > F.lit(1.06).cast("decimal(3,2)") * F.col("low_close"))
    ath = (c * F.lit(1.12).cast("decimal(3,2)")) < F.col("high_close")
    return extremes.select("ticker", "trade_date", boh.alias("is_boh_ok"), ath.alias("is_ath_ok"))


def rolling_stats(prices: DataFrame, windows: tuple[int, ...] = ROLLING_WINDOWS,
                  min_volume: int = MIN_VOLUME) -> DataFrame:
    """Mean price, mean and median volume and tradeability over each ticker's last n trading rows.

    All window lengths share one sort; the results are stacked to one row
    per (ticker, trade_date, n).
    """
    base = Window.partitionBy("ticker").orderBy("trade_date")
    cols = []
    for n in windows:
        w = base.rowsBetween(-(n - 1), 0)
        cols += [
            F.avg(F.col("close_price").cast("double")).over(w).alias(f"_p{n}"),
            F.avg("volume").over(w).cast("double").alias(f"_v{n}"),
            F.percentile(F.col("volume"), F.lit(0.5)).over(w).cast("double").alias(f"_m{n}"),
            F.count("close_price").over(w).alias(f"_c{n}"),
        ]
    wide = prices.select("ticker", "trade_date", *cols)
    per_n = [F.struct(F.lit(n).alias("n"), F.col(f"_p{n}").alias("avg_price"), F.col(f"_v{n}").alias("avg_volume"),
                      F.col(f"_m{n}").alias("median_volume"), F.col(f"_c{n}").alias("n_prices"))
             for n in windows]
    s = wide.select("ticker", "trade_date", F.explode(F.array(*per_n)).alias("_s")).select(
        "ticker", "trade_date", "_s.*")
    ok = F.coalesce(F.col("median_volume") >= min_volume, F.lit(False))
    return s.select("ticker", "trade_date", "n", "avg_price", "avg_volume", "median_volume",
                    ok.alias("is_volume_ok"), (ok & (F.col("n_prices") == F.col("n"))).alias("is_tradeable"))


def coverage_gate(prices: DataFrame, ratio: float = COVERAGE_RATIO) -> DataFrame:
    """Per trade date: tickers with a row, tickers listed so far, and whether coverage reaches `ratio`.

    The running count of listed tickers is a window over a one-row-per-date
    table, which stays small however many rows the price history holds.
    """
    on_date = prices.groupBy("trade_date").agg(F.countDistinct("ticker").alias("tickers_on_date"))
    firsts = (prices.groupBy("ticker").agg(F.min("trade_date").alias("trade_date"))
              .groupBy("trade_date").agg(F.count(F.lit(1)).alias("_new")))
    seen = on_date.join(firsts, "trade_date", "left").withColumn(
        "tickers_seen",
        F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(
            Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long"))
    return seen.select("trade_date", "tickers_on_date", "tickers_seen",
                       (F.col("tickers_on_date") >= F.lit(ratio) * F.col("tickers_seen")).alias("passes"))


def rank_universes(prices: DataFrame, stats: DataFrame, gate: DataFrame, instruments: DataFrame) -> DataFrame:
    """Rank each passing date's tickers by gap to their 20-row mean price within eight universes.

    Members with a gap rank ascending; non-members and NULL gaps tie after
    the last ranked member.  Tickers missing from `instruments` belong to
    'all' only.
    """
    avg20 = stats.filter(F.col("n") == 20).select("ticker", "trade_date", "avg_price")
    days = gate.filter("passes").select("trade_date")
    base = (prices.join(days, "trade_date", "left_semi")
            .join(avg20, ["ticker", "trade_date"], "left")
            .join(instruments.select("ticker", "type", "category"), "ticker", "left"))
    gap = F.col("close_price").cast("double") / F.nullif(F.col("avg_price"), F.lit(0.0)) - 1
    members = F.array(*[
        F.struct(F.lit(name).alias("universe"),
                 (F.lit(True) if test is None else F.coalesce(F.expr(test), F.lit(False))).alias("member"))
        for name, test in UNIVERSES])
    x = base.select("trade_date", "ticker", gap.alias("price_gap"), F.explode(members).alias("_u"))
    w = Window.partitionBy("trade_date", "_u.universe").orderBy(
        F.when(F.col("_u.member"), F.col("price_gap")).asc_nulls_last())
    return x.select("trade_date", F.col("_u.universe").alias("universe"), "ticker", "price_gap",
                    F.rank().over(w).cast("int").alias("gap_rank"))


def top_ranked(ranks: DataFrame, universe: str = "all", n: int = 5) -> DataFrame:
    """The n best-ranked tickers per date in one universe; ties broken by ticker."""
    w = Window.partitionBy("trade_date").orderBy("gap_rank", "ticker")
    return (ranks.filter(F.col("universe") == universe)
            .withColumn("slot", F.row_number().over(w)).filter(F.col("slot") <= n)
            .select("trade_date", F.col("slot").cast("int").alias("slot"), "ticker", "gap_rank"))


def merge_feeds(target: DataFrame | None, feeds_in_order: list[DataFrame], cursor_col: str = "trade_date"):
    """Merge price feeds into one table past a single cursor read before the first feed; later feeds win.

    Returns (rows past the cursor to upsert, the cursor used).  Feeds are
    stacked with a priority literal and one row per (ticker, trade_date) is
    kept, so the result does not depend on which feed a task reads first.
    """
    cursor = None
    if target is not None:
        cursor = target.agg(F.max(cursor_col)).first()[0]
    stacked = None
    for i, f in enumerate(feeds_in_order):
        part = f.select("ticker", "trade_date", "close_price", "volume").withColumn("_prio", F.lit(i))
        stacked = part if stacked is None else stacked.unionByName(part)
    if cursor is not None:
        stacked = stacked.filter(F.col(cursor_col) > F.lit(cursor))
    best = stacked.groupBy("ticker", "trade_date").agg(
        F.max_by(F.struct("close_price", "volume"), "_prio").alias("_v"))
    rows = best.select("ticker", "trade_date", F.col("_v.close_price").alias("close_price"),
                       F.col("_v.volume").alias("volume"))
    return rows, cursor
