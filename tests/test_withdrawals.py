"""Withdrawal decisions, budgets and actions, and the device registry, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from ledgerloom.operators import events

NOW = dt.datetime(2024, 1, 31, 12)  # a Wednesday


def test_known_devices_keep_their_later_time(spark):
    schema = "user_id string, device_token string, app_id string, _ts timestamp_ntz"
    hours = [NOW + dt.timedelta(hours=h) for h in range(4)]
    first = events.device_registry(spark.createDataFrame(
        [("u", "d", "a", hours[2]), ("u", "d", "a", hours[1]), (None, "d", "a", hours[1]), ("v", "n/a", "a", hours[1]),
         ("v", "", "a", hours[1]), ("v", None, "a", hours[1]), ("w", "d", "a", hours[0])], schema))
    assert {r.registry_status for r in first.collect()} == {"NEW"} and first.count() == 3
    second = events.device_registry(spark.createDataFrame(
        [("u", "d", "a", hours[0]), (None, "d", "a", hours[3]), ("u", "e", "a", hours[0])], schema), first)
    assert {(r.user_id, r.device_token): (r.last_seen, r.registry_status) for r in second.collect()} == {
        ("u", "d"): (hours[2], "OLD"), (None, "d"): (hours[3], "OLD"), ("w", "d"): (hours[0], "OLD"),
        ("u", "e"): (hours[0], "NEW")}
