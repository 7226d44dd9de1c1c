"""Jobs that keep state: late rows, moved rows and runs that stop half-way end in the same tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import current, fx, ledger, quality
from ledgerloom.plans.landing import ENTITIES, IncrementalLanding, landed
from ledgerloom.plans.market import MarketScreen, landed_prices, ranks_from
from ledgerloom.sources.sinks import VersionedTable, new_job_folder
from ledgerloom.sources.tables import Tables
from ledgerloom.streaming.balances import LEDGER_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def rows_of(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_balances_are_carried_over_three_batches(spark):
    entries = [(i, f"u{i % 3}", "a", "soft", float(i), "deposit" if i % 2 else "game_entry", None, None,
                T0 + dt.timedelta(hours=i), None, None) for i in range(1, 31)]
    whole = ledger.running_balance(spark.createDataFrame(entries, LEDGER_SCHEMA))
    stored = None
    for begin in (0, 10, 20):
        batch = ledger.running_balance(spark.createDataFrame(entries[begin:begin + 10], LEDGER_SCHEMA))
        stored = ledger.carry_forward_balances(stored, batch)
    assert rows_of(stored.drop("is_latest")) == rows_of(whole)
    assert sorted(r.id for r in stored.filter("is_latest").collect()) == [28, 29, 30]


def test_shifted_quotes_move_and_do_not_repeat(spark):
    quote = ("id long, base string, target string, rate_open double, rate_high double, rate_low double, "
             "rate_close double, ts_start timestamp_ntz, ts_end timestamp_ntz")
    day = dt.datetime(2024, 1, 10)
    quotes = spark.createDataFrame(
        [(i, "USD", "ETH", 2.0, 2.0, 2.0, 0.5 if i == 1 else 2.0, day, day) for i in range(4)], quote)
    inverted = spark.createDataFrame([("ETH", day.date())], "target string, day date")
    dropped, shifted = (spark.createDataFrame([(i,)], "id long") for i in (2, 3))
    found = fx.correct_rates(quotes, inverted, dropped, shifted).collect()
    assert {r.id: (r.rate_close, r.ts_start.day) for r in found} == {0: (2.0, 10), 1: (2.0, 10), 3: (2.0, 8)}
    assert len(found) == 3


def test_only_current_rows_are_late(spark):
    schema = "id long, value string, updated_at timestamp_ntz"
    source = spark.createDataFrame([(1, "old", T0), (1, "new", T0 + dt.timedelta(1)), (2, "edited", T0), (3, "late", T0),
                                    (4, "to come", T0 + dt.timedelta(9))], schema)
    landed = spark.createDataFrame([(1, "new", T0 + dt.timedelta(1)), (2, "as it was", T0)], schema)
    late = quality.reconcile_late_rows(source, ["id"], "updated_at", T0 + dt.timedelta(5), [landed])
    assert sorted(r.id for r in late.collect()) == [2, 3]


def test_late_rows_are_told_by_hashes_that_see_moved_nulls(spark):
    schema = "id long, a string, b string, updated_at timestamp_ntz"
    source = spark.createDataFrame([(1, None, "x", T0), (2, "x", None, T0), (3, None, None, T0)], schema)
    landed = spark.createDataFrame([(1, "x", None, T0), (2, "x", None, T0), (3, None, None, T0)], schema)
    late = quality.reconcile_late_rows(source, ["id"], "updated_at", T0, [landed])
    assert [tuple(r) for r in late.collect()] == [(1, None, "x", T0)]
    # No row is turned into text, which would be shuffled along with every landed row.
    assert "json" not in late._jdf.queryExecution().optimizedPlan().toString().lower()


def test_rows_behind_the_cursor_are_landed(spark, tables_small):
    tables = Tables(spark, tables_small)
    payments = tables.wallet_payments.cache()
    job = IncrementalLanding(spark, ENTITIES["wallet_payments"], new_job_folder(spark, "test-landing"))
    late = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    job.run(payments.filter(~late), tables)
    once = IncrementalLanding(spark, ENTITIES["wallet_payments"], new_job_folder(spark, "test-landing"))
    assert rows_of(job.run(payments, tables)["accepted"]) == rows_of(once.run(payments, tables)["accepted"])


def test_landing_by_files_follows_changed_users(spark, tables_small, tmp_path):
    tables = Tables(spark, tables_small)
    feeds = ("players", "tenant_apps", "game_rooms", "player_idents", "game_plays", "wallet_payments", "money_ledger")
    for name in feeds:
        rows = tables.get(name)
        later = F.pmod(F.xxhash64(*rows.columns), F.lit(9)) == 0 if name == "game_plays" else F.lit(False)
        rows.filter(~later).coalesce(1).write.parquet(f"{tmp_path}/t/{name}.parquet")
    jobs = [IncrementalLanding(spark, ENTITIES[name], f"{tmp_path}/state") for name in ("player_idents", "game_plays", "players")]
    before = [job.land(f"{tmp_path}/t").count() for job in jobs]

    # Late plays arrive, and a user with accepted rows turns invalid.
    plays = tables.game_plays
    plays.filter(F.pmod(F.xxhash64(*plays.columns), F.lit(9)) == 0).coalesce(1).write.mode("append").parquet(
        f"{tmp_path}/t/game_plays.parquet")
    user = jobs[0].landed().join(jobs[1].landed(), "user_id", "left_semi").agg(F.min("user_id")).first()[0]
    newest = F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz")
    current.current_users(tables.players.filter(F.col("user_id") == user)).select(*tables.players.columns).withColumns(
        {"flags": F.lit(0).cast("long"), "updated_at": newest}).write.mode("append").parquet(f"{tmp_path}/t/players.parquet")
    for job, rows in zip(jobs, before):
        found = job.land(f"{tmp_path}/t")
        assert rows_of(found) == rows_of(landed(spark, f"{tmp_path}/t", job.spec.name)) and found.count() != rows
        assert found.filter(F.col("user_id") == user).isEmpty()
    version = jobs[1].labelled.current_version()
    jobs[1].land(f"{tmp_path}/t")
    assert jobs[1].labelled.current_version() == version


def test_a_damaged_manifest_is_an_error(spark):
    table = VersionedTable(spark, new_job_folder(spark, "test-table"))
    assert table.read() is None
    table.write(spark.range(3))
    assert table.read().count() == 3
    spark.range(1).selectExpr("'not a manifest' AS value").write.mode("append").text(f"{table.location}/_manifest")
    with pytest.raises(Exception, match="(?i)malformed"):
        table.read()


def test_a_stopped_screen_recomputes_its_changes(spark, tables_small, tmp_path):
    tables = Tables(spark, tables_small)
    for name in ("price_sheet", "instruments"):
        getattr(tables, name).coalesce(1).write.parquet(f"{tmp_path}/a/{name}.parquet")
    changed = F.when(F.col("DATE1").endswith("2023"), "77.5").otherwise(F.col("CLOSEPRICE"))
    tables.price_sheet.coalesce(1).withColumn("CLOSEPRICE", changed).write.parquet(f"{tmp_path}/b/price_sheet.parquet")
    tables.instruments.write.parquet(f"{tmp_path}/b/instruments.parquet")
    before, after = Tables(spark, f"{tmp_path}/a"), Tables(spark, f"{tmp_path}/b")

    state = new_job_folder(spark, "test-screen")
    MarketScreen(spark, state).run(before)
    stopped = MarketScreen(spark, state)

    def stop(_):
        raise RuntimeError("stopped")

    stopped.extremes.write = stop
    with pytest.raises(RuntimeError):
        stopped.run(after)
    found = MarketScreen(spark, state).run(after)["ranks"]
    assert rows_of(found) == rows_of(ranks_from(landed_prices(after), after.instruments))
