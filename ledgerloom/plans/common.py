"""Shared pieces of the runnable jobs: the as-of time, the rate grid and current plays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ledgerloom.operators import current, fx
from ledgerloom.sources.tables import Tables

# The as-of time of the gaming data: every "now" of the jobs is this instant.
AS_OF = dt.datetime(2024, 1, 31, 12, 0, 0)

def rate_grid(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The filled USD rate grid (currency pairs x 10-minute slots, bounded by time, not by the facts).

    Joins to it are planned as shuffle joins on (target, slot); adaptive
    execution measures the grid once it is computed and switches to a
    broadcast join only when the measured size is under the broadcast
    threshold, so the broadcast is always size-checked.
    """
    return fx.usd_rate_grid(t.fx_quotes, as_of)


def current_plays(t: Tables) -> DataFrame:
    return current.current_plays(t.game_plays)
