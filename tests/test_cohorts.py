"""Retention, lifecycle, reconciliation and portfolio values on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerloom.operators import cohorts, payments, valuation

T0 = dt.datetime(2024, 1, 1, 9)


def test_retention_counts_each_user_once_and_leaves_open_days_null(spark):
    users = spark.createDataFrame([("u1", "a", T0), ("u2", "a", T0), ("u3", "a", T0 + dt.timedelta(28))],
                                  "user_id string, app_id string, created_at timestamp_ntz")
    plays = spark.createDataFrame([("u1", "a", T0 + dt.timedelta(1)), ("u1", None, T0 + dt.timedelta(7))],
                                  "user_id string, app_id string, created_at timestamp_ntz")
    sessions = spark.createDataFrame([("u1", "a", T0 + dt.timedelta(1)), ("u2", "b", T0 + dt.timedelta(1))],
                                     "user_id string, app_id string, session_start timestamp_ntz")
    rows = cohorts.retention_cohorts(users, plays, sessions, dt.date(2024, 1, 31)).collect()
    assert sorted((r.signup_date.day, r.users, r.day_1, r.day_7, r.day_30) for r in rows) == [
        (1, 2, 0.5, 0.0, None), (29, 1, 0.0, None, None)]


def test_first_and_latest_events_keep_ties(spark):
    times = [0, 1, 1, 2, 3, 3, 4, 30, 30]
    events = spark.createDataFrame(
        [("play", "u", "a", str(i), T0 + dt.timedelta(days=t)) for i, t in enumerate(times)],
        "stream string, user_id string, app_id string, event_id string, event_at timestamp_ntz")
    found = {int(r.event_id): (r.first_rank, r.last_rank) for r in cohorts.user_lifecycle(events).collect()}
    assert found == {0: (1, 9), 1: (2, 7), 2: (2, 7), 3: (4, 6), 4: (5, 4), 5: (5, 4), 7: (8, 1), 8: (8, 1)}


def test_only_differently_booked_payments_are_listed(spark):
    ledger = spark.createDataFrame(
        [(1, "deposit", "ETH", 2.0, T0), (1, "deposit", "ETH", 2.0, T0), (2, "withdraw", "ETH", -3.0, T0),
         (3, "withdraw", "ETH", 4.0, T0), (4, "game_win", "ETH", 9.0, T0)],
        "id long, reason string, currency string, change double, created_at timestamp_ntz")
    paid = spark.createDataFrame(
        [(7, "deposit", 0, "ETH", 2.0, T0, T0), (7, "deposit", 3, "ETH", 2.0, T0, T0 + dt.timedelta(1)),
         (8, "withdraw", 1, "ETH", 3.0, T0, T0), (9, "withdraw", 3, "ETH", 4.0, T0, T0), (10, "withdraw", 2, "ETH", 5.0, T0, T0)],
        "id long, type string, status int, currency string, amount double, created_at timestamp_ntz, updated_at timestamp_ntz")
    rows = payments.reconcile_payments(ledger, paid).collect()
    assert sorted((r.type, r.amount, r.payment_rows, r.ledger_rows) for r in rows) == [
        ("withdraw", -4.0, 0, 1), ("withdraw", 4.0, 1, 0)]


def test_portfolio_value_after_a_buy_and_a_sale(spark):
    days = [dt.date(2024, 1, d) for d in (2, 3, 4)]
    gate = spark.createDataFrame([(d, True) for d in days] + [(dt.date(2024, 1, 5), False)], "trade_date date, passes boolean")
    prices = spark.createDataFrame([("X", days[1], 12.0), ("X", days[2], None)], "ticker string, trade_date date, close_price double")
    instruments = spark.createDataFrame([("X", "EQUITY", "MIDCAP")], "ticker string, type string, category string")
    lot = (1, "X", 10, 10.0, dt.date(2024, 1, 1), None, None)
    sold = (2, "X", 5, 10.0, days[1], 20.0, days[2])
    stored = spark.createDataFrame(
        [(1, days[0], [lot, lot, sold], [(1, dt.date(2023, 12, 31), 1000.0)])],
        "portfolio_id long, opened_on date, lots array<struct<lot_id long, ticker string, units long, buy_price double, "
        "bought_on date, sell_price double, sold_on date>>, contributions array<struct<contribution_id long, paid_on date, "
        "amount double>>")
    rows = sorted(valuation.portfolio_history(stored, prices, gate, instruments).collect(), key=lambda r: r.trade_date)
    bought = 1000 - 100 - 23.6 - 0.11872
    second = bought - 50 - 23.6 - 0.05936
    last = second + 100 - 45.135 - 0.10372 - 0.2 * 50
    assert [(r.open_lots, r.paid_in) for r in rows] == [(1, 1000.0), (2, 1000.0), (1, 1000.0)]
    assert [r.cash for r in rows] == pytest.approx([bought, second, last])
    assert [r.market_value for r in rows] == pytest.approx([100, 180, 120])
