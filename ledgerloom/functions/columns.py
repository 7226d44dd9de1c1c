"""Column-expression helpers.

All helpers return `Column` objects built from Spark built-ins, so they stay
inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions import codes

FEE_ELEMENT = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("amount", T.DoubleType()),
])
FEE_ARRAY = T.ArrayType(FEE_ELEMENT)
PRIZE_POOL = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("rewards", T.ArrayType(T.DoubleType())),
])
JSON_OPTIONS = {"mode": "PERMISSIVE"}


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_ntz(c: str | Column) -> Column:
    """Cast to a zone-free timestamp (the type of every table timestamp)."""
    return col_or(c).cast(T.TimestampNTZType())


def slot_10m(c: str | Column) -> Column:
    """Floor a timestamp to its 10-minute slot (minutes 0, 10, ... 50, seconds zeroed)."""
    t = ts_ntz(c)
    minute_start = ts_ntz(F.date_trunc("minute", t))
    return ts_ntz(F.timestamp_add("MINUTE", -(F.minute(t) % 10), minute_start))


def truncate_to(grain: str, c: str | Column) -> Column:
    """Truncate a timestamp to an 'hour' or 'day' bucket, keeping it zone-free."""
    return ts_ntz(F.date_trunc(grain, ts_ntz(c)))


def is_hard(c: str | Column) -> Column:
    return col_or(c).isin(*codes.HARD_CURRENCIES)


def is_soft(c: str | Column) -> Column:
    return col_or(c).isin(*codes.SOFT_CURRENCIES)


def is_bonus(c: str | Column) -> Column:
    """B followed by a hard code: BETH is bonus ETH; BOLT alone is a hard code."""
    c = col_or(c)
    return c.startswith("B") & F.substring(c, 2, 1_000_000).isin(*codes.HARD_CURRENCIES)


def currency_match(c: str | Column) -> Column:
    """The base currency: a bonus code without its B, every other code unchanged."""
    c = col_or(c)
    return F.when(is_bonus(c), F.substring(c, 2, 1_000_000)).otherwise(c)


def reason_txn_type(reason: str | Column) -> Column:
    r = col_or(reason)
    return (
        F.when(r.isin(*codes.CREDIT_REASONS), F.lit("credit"))
        .when(r.isin(*codes.DEBIT_REASONS), F.lit("debit"))
        .when(r.isin(*codes.NEUTRAL_REASONS), F.lit("neutral"))
    )


def reason_category(reason: str | Column) -> Column:
    r = col_or(reason)
    return (
        F.when(r.isin(*codes.GAME_REASONS), F.lit("game"))
        .when(r.isin(*codes.KNOWN_REASONS), r)
    )


def signed_change(reason: str | Column, change: str | Column) -> Column:
    """Credit rows add abs(change), debit rows subtract it, anything else adds 0."""
    r, ch = col_or(reason), col_or(change)
    return (
        F.when(r.isin(*codes.CREDIT_REASONS), F.abs(ch))
        .when(r.isin(*codes.DEBIT_REASONS), -F.abs(ch))
        .otherwise(F.lit(0.0))
    )


def has_bit(c: str | Column, bit: int) -> Column:
    return (col_or(c).bitwiseAND(F.lit(bit)) != 0)


def game_status(flags: str | Column) -> Column:
    """Lowest set status bit wins; other bits are ignored."""
    f = col_or(flags)
    expr = None
    for bit, label in codes.PLAY_STATUS_BITS:
        cond = f.bitwiseAND(F.lit(bit)) != 0
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(codes.PLAY_STATUS_UNKNOWN))


def fake_flag(flags: str | Column) -> Column:
    return F.when(has_bit(flags, codes.FAKE_PLAY_BIT), F.lit("fake")).otherwise(F.lit("normal"))


def parse_fee_array(c: str | Column) -> Column:
    """Entry-fee JSON array; NULL, empty or unparseable text gives an empty array."""
    parsed = F.from_json(col_or(c), FEE_ARRAY, JSON_OPTIONS)
    return F.coalesce(parsed, F.array().cast(FEE_ARRAY))


def parse_fee_object(c: str | Column) -> Column:
    return F.from_json(col_or(c), FEE_ELEMENT, JSON_OPTIONS)


def parse_prize_pool(c: str | Column) -> Column:
    return F.from_json(col_or(c), PRIZE_POOL, JSON_OPTIONS)


def first_where(arr: Column, pred) -> Column:
    """First element of an array satisfying a predicate, NULL when none does."""
    return F.get(F.filter(arr, pred), 0)


def bracket(value: Column, missing: str = "") -> Column:
    """'[' + value + ']', with `missing` inside the brackets when the value is NULL."""
    return F.concat(F.lit("["), F.coalesce(value, F.lit(missing)), F.lit("]"))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Hour boundaries crossed between two times (both sides truncated to the hour)."""
    s = truncate_to("hour", start)
    e = truncate_to("hour", end)
    return F.timestamp_diff("HOUR", s, e)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("SECOND", ts_ntz(start), ts_ntz(end))


def all_columns_text(df_columns: list[str]) -> Column:
    """Every column cast to text, NULL written as 'NULL', joined by '|' in table order."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in df_columns]
    return F.concat_ws("|", *parts)


def row_hash(df_columns: list[str]) -> Column:
    return F.md5(all_columns_text(df_columns))


def any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def sum_or_zero(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))
