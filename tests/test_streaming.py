"""The streamed balance table equals the batch definition, across restarts and late rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from ledgerloom.operators import ledger
from ledgerloom.streaming.balances import LEDGER_SCHEMA, BalanceStream

T0 = dt.datetime(2024, 1, 1)


def _ledger(spark, rows):
    full = [(i, u, a, c, ch, r, None, None, T0 + dt.timedelta(minutes=m), None, None) for i, u, a, c, ch, r, m in rows]
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def _batch_balances(df):
    rb = ledger.running_balance(df)
    return ledger.latest_account_balances(rb, ledger.impute_overdrafts(rb))


def _as_set(df):
    return {tuple(r) for r in df.select("user_id", "app_id", "currency_match", "last_id", "balance",
                                        "repaired_balance").collect()}


def test_stream_restart_with_late_row_equals_batch(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "ledger")
    first = [
        (1, "u1", "a", "soft", 10.0, "deposit", 0),
        (2, "u1", "a", "soft", 4.0, "game_entry", 10),
        (3, "u1", None, "BETH", 2.0, "bonus_grant", 5),
        (4, "u2", "a", "ETH", 1.0, "withdraw", 1),
    ]
    late = [
        (5, "u1", "a", "soft", 20.0, "game_entry", 5),     # arrives later but sorts before id 2
        (1, "u1", "a", "soft", 10.0, "deposit", 0),        # re-sent row counts once
        (6, "u1", None, "ETH", 1.0, "deposit", 1),
    ]
    _ledger(spark, first).write.parquet(os.path.join(src, "part1"))
    job = BalanceStream(spark, os.path.join(work, "state"))
    checkpoint = os.path.join(work, "checkpoint")
    out1 = job.run(os.path.join(src, "*"), checkpoint)
    assert _as_set(out1) == _as_set(_batch_balances(_ledger(spark, first)))

    _ledger(spark, late).write.parquet(os.path.join(src, "part2"))
    job = BalanceStream(spark, os.path.join(work, "state"))
    out2 = job.run(os.path.join(src, "*"), checkpoint)
    assert _as_set(out2) == _as_set(_batch_balances(_ledger(spark, first + late)))

    again = BalanceStream(spark, os.path.join(work, "state")).run(os.path.join(src, "*"), checkpoint)
    assert _as_set(again) == _as_set(out2)


def test_balances_are_worked_out_with_one_shuffle_of_the_rows_for_each_running_sum(spark):
    entries = _ledger(spark, [
        (1, "u1", None, "soft", 10.0, "deposit", 0),
        (1, "u1", None, "soft", 10.0, "deposit", 0),
        (2, "u1", None, "soft", 25.0, "game_entry", 1),
        (3, "u1", None, "soft", 5.0, "deposit", 24 * 60),
        (4, "u1", "a", "soft", 7.0, "deposit", 3),
    ])
    balances = ledger.running_balance(entries)
    repaired = ledger.impute_overdrafts(balances)
    assert sorted((r.id, r.balance) for r in balances.collect()) == [(1, 10.0), (2, -15.0), (3, -10.0), (4, 7.0)]
    # An overdrawn row comes after minus the greater of its balance and its change: 15 for row 2, -5 for row 3.
    assert sorted((r.id, r.is_real, r.reason, r.repaired_balance) for r in repaired.collect()) == [
        (1, 1, "deposit", 10.0), (2, 0, "imputed", 25.0), (2, 1, "game_entry", 0.0),
        (3, 0, "imputed", -5.0), (3, 1, "deposit", 0.0), (4, 1, "deposit", 7.0)]
    latest = ledger.latest_account_balances(balances, repaired)
    assert _as_set(latest) == {("u1", None, "soft", 3, -10.0, 0.0), ("u1", "a", "soft", 4, 7.0, 7.0)}
    assert ledger.running_balance(entries.limit(0)).isEmpty()
    # Only the newest row of each account is joined; a join below that would shuffle every row again.
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1
