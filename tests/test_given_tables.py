"""Wallet findings, profiles, award breakdowns and payment matches on rows whose result is worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

from ledgerloom.operators import dimensions, events, leaderboard, payments

T0 = dt.datetime(2024, 1, 10, 12)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_wallet_findings(spark):
    pays = spark.createDataFrame([("w1",), ("w9",), ("w9",)], "ident_value string")
    idents = spark.createDataFrame(
        [("w1", "web3_eth", at(0)), ("w2", "web3auth_google", at(0)), ("w3", "web3auth_google", at(-9e6)),
         ("w4", "web3auth_apple", at(5)), ("w5", "web3_eth", at(0))],
        "ident_value string, ident_type string, created_at timestamp_ntz")
    # w4 was topped up after its first row; w5 never was.
    registry = spark.createDataFrame(
        [(1, "web3auth_apple", "w4", 0, at(0)), (1, "web3auth_apple", "w4", 1, at(9)), (2, "web3_eth", "w5", 0, at(0))],
        "id long, ident_type string, ident_value string, init int, updated_at timestamp_ntz")
    found = {(r.ident_value, r.finding) for r in payments.wallet_audit(pays, idents, registry, at(-60)).collect()}
    assert found == {("w9", "payment wallet missing from identities"), ("w5", "wallet not initialised"),
                     ("w2", "web3auth identity missing from wallet registry")}


def test_profiles(spark):
    def data(time: str, name: str = " Ann ", **wallet) -> str:
        wallets = [{"address": "0x1", "chain": "base", "is_active": True, "time": time} | wallet, {"address": "0x2"}]
        board = {"board": {"is_connected": True, "wallets": wallets}}
        return json.dumps({"n": name, "p": "pic", "d": json.dumps(board)})

    texts = {"slashes": data("03/01/2024 08:07:59 PM"), "dashes": data("04-01-2024 20:07"), "dots": data("05.01.2024, 20:07:59"),
             "month-first": data("12/25/2023, 08:07:59 AM"), "no-date": data("soon"), "cut": data("03/01/2024")[:40],
             "missing": None, "empty": json.dumps({"n": "Bo", "p": None, "d": "{}"})}
    rows = [(user, "a", text, at(0)) for user, text in texts.items()] + [("dots", "a", data("01.02.2023", "Old"), at(-1))]
    found = {r.user_id: r for r in dimensions.extract_profiles(spark.createDataFrame(
        rows, "user_id string, app_id string, data string, updated_at timestamp_ntz")).collect()}
    days = {user: r.wallet_connected_on and str(r.wallet_connected_on) for user, r in found.items()}
    assert days == {"slashes": "2024-01-03", "dashes": "2024-01-04", "dots": "2024-01-05", "month-first": "2023-12-25",
                    "no-date": None, "cut": None, "missing": None, "empty": None}
    assert tuple(found["dots"])[2:8] == ("Ann", "pic", True, "0x1", "base", True)
    assert tuple(found["empty"])[2:6] == ("Bo", None, None, None)


def test_the_newest_score_award_counts(spark):
    def event(number: int, play: str, name: str, base: int, as_text: bool = False):
        award = {"award_name": name, "award_match_id": play, "award_breakdown": {"base": base}}
        data = {"_replay_id": f"r{number}", "format": "v2", "name": "Award", "user_id": "u",
                "generic_data": {"Award": json.dumps(award) if as_text else award}}
        return "a", at(number), at(number), T0.date(), json.dumps(data)

    feed = spark.createDataFrame([event(1, "p1", "score", 1), event(2, "p1", "score", 2, True), event(3, "p1", "match_bonus", 3),
                                  event(4, "p2", "match_bonus", 4)],
                                 "app_id string, ts timestamp_ntz, _ts timestamp_ntz, _tsdate date, data string")
    apps = spark.createDataFrame([("a",)], "app_id string")
    found = leaderboard.score_breakdowns(events.flatten_events(events.land_events(feed, apps), ("Award",))).collect()
    assert [(r.id, json.loads(r.award_breakdown)) for r in found] == [("p1", {"base": 2})]


def test_the_nearest_payment(spark):
    def ledger(number: int, seconds: float, user: str = "u", reason: str = "deposit"):
        return number, user, reason, at(seconds)

    def paid(number: int, seconds: float, wallet: str = "w", kind: str = "deposit"):
        return number, wallet, kind, at(seconds), at(seconds)

    pays = spark.createDataFrame(
        [paid(1, 0), paid(2, 100), paid(3, 100), paid(4, 130, "v"), paid(5, 1300), paid(6, 50, kind="withdraw"), paid(7, 5000)],
        "id long, ident_value string, type string, created_at timestamp_ntz, updated_at timestamp_ntz")
    idents = spark.createDataFrame([("u", "w"), ("u", "v"), ("u", "w"), ("x", "w")], "user_id string, ident_value string")
    # 50: as near to 1 as to 2, the earlier one counts; 125: the other wallet is nearer; 700 and 5600.5: the bound.
    rows = [ledger(10, 50), ledger(11, 125), ledger(12, 700), ledger(13, 5600), ledger(14, 5600.5), ledger(15, 90, "x"),
            ledger(16, 90, "nobody"), ledger(17, 90, reason="withdraw"), ledger(18, 90, reason="game_win"), ledger(10, 50)]
    found = payments.match_nearest_payment(
        spark.createDataFrame(rows, "id long, user_id string, reason string, created_at timestamp_ntz"), idents, pays)
    assert {r.ledger_id: (r.payment_id, r.gap_seconds) for r in found.collect()} == {
        10: (1, -50), 11: (4, 5), 12: (4, -570), 13: (7, -600), 14: (None, None), 15: (2, 10), 16: (None, None), 17: (6, -40)}
