"""Hand-worked ledger cases: signs, running balances, overdraft repair and FIFO credit use."""

from __future__ import annotations

import datetime as dt

from ledgerloom.operators import ledger

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)
LEDGER_SCHEMA = "id long, user_id string, app_id string, currency string, change double, reason string, created_at timestamp_ntz"


def _rows(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_running_balance_signs_by_reason_and_orders_by_time_then_id(spark):
    df = _rows(spark, [
        (3, "u1", "a", "soft", 5.0, "deposit", _at(1)),
        (2, "u1", "a", "soft", 4.0, "game_entry", _at(1)),      # same time: id 2 before id 3
        (1, "u1", "a", "soft", 10.0, "game_win", _at(0)),
        (4, "u1", "a", "soft", -7.0, "admin_adjust", _at(2)),   # neutral reason moves nothing
        (5, "u1", "a", "soft", 3.0, "mystery", _at(3)),         # unknown reason is neutral too
        (5, "u1", "a", "soft", 3.0, "mystery", _at(3)),         # exact repeat collapses
    ])
    out = {r["id"]: (r["signed_change"], r["balance"]) for r in ledger.running_balance(df).collect()}
    assert out == {1: (10.0, 10.0), 2: (-4.0, 6.0), 3: (5.0, 11.0), 4: (0.0, 11.0), 5: (0.0, 11.0)}


def test_running_balance_accounts_split_by_app_base_currency_and_null_app(spark):
    df = _rows(spark, [
        (1, "u1", None, "ETH", 1.0, "deposit", _at(0)),
        (2, "u1", None, "BETH", 2.0, "bonus_grant", _at(1)),   # bonus ETH shares the ETH account
        (3, "u1", "a", "ETH", 4.0, "deposit", _at(2)),
        (4, "u1", None, "BOLT", 8.0, "deposit", _at(3)),       # BOLT is a hard code, not bonus OLT
    ])
    out = {r["id"]: (r["currency_match"], r["balance"]) for r in ledger.running_balance(df).collect()}
    assert out == {1: ("ETH", 1.0), 2: ("ETH", 3.0), 3: ("ETH", 4.0), 4: ("BOLT", 8.0)}


def test_impute_overdrafts_example(spark):
    df = _rows(spark, [
        (1, "u1", "a", "soft", 5.0, "deposit", _at(0)),
        (2, "u1", "a", "soft", 8.0, "game_entry", _at(1)),
        (3, "u1", "a", "soft", 2.0, "game_entry", _at(2)),
    ])
    out = ledger.impute_overdrafts(ledger.running_balance(df))
    got = [(r["id"], r["is_real"], r["signed_change"], r["repaired_balance"])
           for r in out.orderBy("created_at", "id", "is_real").collect()]
    assert got == [(1, 1, 5.0, 5.0), (2, 0, 3.0, 8.0), (2, 1, -8.0, 0.0), (3, 0, 2.0, 2.0), (3, 1, -2.0, 0.0)]


def test_fifo_example_and_statuses(spark):
    df = _rows(spark, [
        (1, "u1", "a", "soft", 10.0, "deposit", _at(0)),
        (2, "u1", "a", "soft", 10.0, "game_win", _at(1)),
        (3, "u1", "a", "soft", 10.0, "daily_reward", _at(2)),
        (4, "u1", "a", "soft", -15.0, "game_entry", _at(3)),
        (5, "u2", "a", "soft", 7.0, "deposit", _at(0)),         # untouched credit is still Partial
    ])
    out = {r["id"]: (r["remaining_credit"], r["consumption_status"])
           for r in ledger.consume_credits_fifo(df).collect()}
    assert out == {1: (0.0, "Full"), 2: (5.0, "Partial"), 3: (10.0, "Partial"), 4: (None, "No"),
                   5: (7.0, "Partial")}


def test_fifo_consumption_equals_least_of_credits_and_debits(spark):
    rows = []
    for i in range(40):
        reason = "deposit" if i % 3 else "withdraw"
        rows.append((i, f"u{i % 4}", "a", "soft", float(i % 7 + 1), reason, _at(i)))
    df = _rows(spark, rows)
    out = ledger.consume_credits_fifo(df).collect()
    for u in range(4):
        credits = sum(r[4] for r in rows if r[1] == f"u{u}" and r[5] == "deposit")
        debits = sum(r[4] for r in rows if r[1] == f"u{u}" and r[5] == "withdraw")
        left = sum(r["remaining_credit"] for r in out if r["user_id"] == f"u{u}" and r["remaining_credit"] is not None)
        assert abs((credits - left) - min(credits, debits)) < 1e-9


def test_running_balance_spreads_a_hot_account_and_matches_brute_force(spark):
    rows = [(i, "house", "a", "soft", float(i % 5 + 1), "deposit" if i % 2 else "game_entry",
             T0 + dt.timedelta(hours=7 * i)) for i in range(300)]
    df = _rows(spark, rows)
    got = {r["id"]: r["balance"] for r in ledger.running_balance(df).collect()}
    bal = 0.0
    for r in sorted(rows, key=lambda x: (x[6], x[0])):
        bal += r[4] if r[5] == "deposit" else -r[4]
        assert abs(got[r[0]] - bal) < 1e-9
