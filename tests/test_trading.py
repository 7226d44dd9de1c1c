"""One trading day against a plain computation, and its stored state across days."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerloom.operators import market, trading, valuation
from ledgerloom.plans.market import landed_prices, ranks_from
from ledgerloom.plans.portfolio import TradingBook, portfolio_history
from ledgerloom.sources.tables import Tables


def plain_day(portfolios, instruments, ranks, close_before, close_now, before, now, cash):
    """The day's trades, portfolio by portfolio."""
    kind = {i.ticker: "ETF" if i.type == "ETF" else i.category for i in instruments}
    equity = {i.ticker: i.type == "EQUITY" or i.category == "EQUITY" for i in instruments}
    out = set()
    for p in portfolios:
        lots = [r for r in {tuple(r): r for r in p.lots}.values() if r.bought_on < now]
        opened = [r for r in lots if r.sold_on is None]
        by_ticker = defaultdict(list)
        for r in opened:
            by_ticker[r.ticker].append(r)
        money, left = cash.get(p.portfolio_id, 0.0), defaultdict(list)
        for ticker, mine in by_ticker.items():
            mean = sum(r.units * r.buy_price for r in mine) / sum(r.units for r in mine)
            for r in mine:
                days, close = (before - r.bought_on).days, close_before.get(ticker)
                base = {"ETF": 0.05, "NIFTY50": 0.06, "NIFTYNEXT50": 0.07}.get(kind.get(ticker))
                steps = days // 60 + max(x.depth for x in mine) + len(opened) // 20 - 1
                if close and close / mean - 1 >= (0.03 if base is None else max(0.03, base - 0.005 * steps)):
                    out.add((p.portfolio_id, "sell", ticker, r.lot_id, before, r.units, close))
                    gain = max(0.0, r.units * (close - r.buy_price))
                    tax = 0.125 if days > 366 else 0.2 if equity.get(ticker) else 0.35
                    money += r.units * close * (1 - 0.0010372) - 45.135 - tax * gain
                else:
                    left[ticker].append(r)
        wanted = []
        for rank, ticker in sorted(ranks[p.universe])[:5]:
            mine, close = left[ticker], close_now.get(ticker)
            mean = sum(r.units * r.buy_price for r in mine) / sum(r.units for r in mine) if mine else 0
            if close and (not mine or len(mine) < 4 and close < {1: 0.95, 2: 0.9, 3: 0.85}[len(mine)] * mean):
                wanted.append((len(mine), rank, ticker, close))
        for n, (_, _, ticker, close) in enumerate(sorted(wanted)[:2], 1):
            units = math.ceil(p.base_amount * 1.04 ** ((len(lots) + n - 1) // 20) / close)
            if units * close < money:
                out.add((p.portfolio_id, "buy", ticker, None, now, units, close))
    return out


def test_a_day_equals_a_plain_computation_and_repeats(spark, tables_small, tmp_path):
    t = Tables(spark, tables_small)
    prices = landed_prices(t).cache()
    now, before = [r.trade_date for r in market.coverage_gate(prices).filter("passes").orderBy(F.desc("trade_date")).limit(2).collect()]
    close = {d: {r.ticker: float(r.close_price) for r in prices.filter((F.col("trade_date") == d) & F.col("close_price").isNotNull()).collect()}
             for d in (now, before)}
    ranks = defaultdict(list)
    for r in ranks_from(prices, t.instruments).filter(F.col("trade_date") == now).collect():
        ranks[r.universe].append((r.gap_rank, r.ticker))
    cash = {r.portfolio_id: r.cash for r in portfolio_history(spark, tables_small).filter(F.col("trade_date") == before).collect()}
    found = trading.cash_at(t.portfolios, valuation.flat_lots(t.portfolios), t.instruments, before).collect()
    assert all(abs(r.cash - cash[r.portfolio_id]) < 1e-4 for r in found if r.portfolio_id in cash)

    book = TradingBook(spark, str(tmp_path))
    trades = {tuple(r) for r in book.run(t).collect()}
    expected = plain_day(t.portfolios.collect(), t.instruments.collect(), ranks, close[before], close[now], before, now, cash)
    assert trades == expected and {side for _, side, *_ in trades} == {"buy", "sell"}

    # The day is stored with its lots and postings; running it again changes nothing.
    lots = book.lots(t.portfolios)
    stored = sorted(map(str, lots.collect()))
    assert len(stored) == valuation.flat_lots(t.portfolios).count() + sum(side == "buy" for _, side, *_ in trades)
    assert lots.filter(F.col("sold_on") == before).count() >= sum(side == "sell" for _, side, *_ in trades)
    assert {tuple(r) for r in book.run(t).collect()} == trades
    assert sorted(map(str, book.lots(t.portfolios).collect())) == stored and book.postings.read().count() == len(trades)
