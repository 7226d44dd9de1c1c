"""Data quality: validation rules with quarantine, app scoping, snapshots, drift and reconciliation.

Validation labels every row of a batch with the first failing rule's issue
(NULL when it passes) instead of filtering, so accepted and quarantined rows
always partition the batch.  Parent lookups (valid users, company apps,
rooms) are joins to one-row-per-key tables; the app and room tables are tiny
and AQE broadcasts them, while the user join on a hot user is split by AQE's
skew-join handling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions import codes
from ledgerloom.functions.columns import has_bit, parse_fee_object, parse_prize_pool
from ledgerloom.operators.current import current_users, newest_rows

PLAY_COLUMNS = ["id", "match_id", "room_id", "app_id", "user_id", "flags", "score", "position", "ended_at",
                "created_at", "updated_at"]
USER_COLUMNS = ["user_id", "app_id", "company_id", "flags", "attribution", "last_login", "created_at",
                "updated_at"]
IDENT_COLUMNS = ["user_id", "ident_value", "ident_type", "friendly_name", "created_at", "updated_at"]
LEDGER_COLUMNS = ["id", "user_id", "app_id", "currency", "change", "reason", "created_at"]
PAYMENT_COLUMNS = ["id", "app_id", "type", "status", "amount", "withdraw_fee", "currency", "ident_value",
                   "nominated_address", "created_at", "updated_at", "decided_at"]


def first_failure(*rules) -> F.Column:
    """The issue of the first rule whose condition is true; NULL when none is (NULL conditions pass)."""
    expr = None
    for cond, issue in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(issue)) if expr is None else expr.when(c, F.lit(issue))
    return expr


def user_status(players: DataFrame) -> DataFrame:
    """(user_id, company_id, _valid) from each user's current row."""
    return current_users(players).select(
        "user_id", "company_id", has_bit("flags", codes.VALID_USER_BIT).alias("_valid"))


def validate_users(players: DataFrame) -> DataFrame:
    """Current user rows labelled with rule 11 (valid-user flag bit unset) or 21 (conflicting newest rows)."""
    cur = current_users(players)
    issue = first_failure(
        (~has_bit("flags", codes.VALID_USER_BIT), codes.ISSUE_INVALID_USER),
        (F.col("_conflict"), codes.ISSUE_DUPLICATE),
    )
    return cur.withColumn("issue_type", issue).drop("_conflict")


def accepted_users(players: DataFrame, apps: DataFrame) -> DataFrame:
    """Accepted users fanned out to one row per app of their company."""
    ok = validate_users(players).filter(F.col("issue_type").isNull())
    return (ok.join(apps.select("company_id", "app_id"), "company_id")
            .select(*USER_COLUMNS))


def validate_plays(plays: DataFrame, players: DataFrame, apps: DataFrame, rooms: DataFrame) -> DataFrame:
    """Newest version of each play labelled with rules 11, 12, 21, 41 and 42 (first failure wins)."""
    cur = newest_rows(plays, ["id"])
    users = user_status(players)
    company_apps = apps.select("company_id", "app_id").distinct().withColumn("_app_ok", F.lit(True))
    room = rooms.select(
        "room_id",
        parse_prize_pool("prize_pool")["currency"].alias("_room_prize_cur"),
        parse_fee_object("entry_fee")["currency"].alias("_room_fee_cur"),
    )
    j = (cur.join(users, "user_id", "left")
         .join(company_apps, ["company_id", "app_id"], "left")
         .join(room, "room_id", "left"))
    has_orig = F.col("original_entry_fee").isNotNull()
    issue = first_failure(
        (~F.coalesce(F.col("_valid"), F.lit(False)), codes.ISSUE_INVALID_USER),
        (F.col("app_id").isNull() | F.col("_app_ok").isNull(), codes.ISSUE_USER_APP),
        (F.col("_conflict"), codes.ISSUE_DUPLICATE),
        (has_orig & (parse_prize_pool("prize_pool")["currency"] != F.col("_room_prize_cur")),
         codes.ISSUE_PRIZE_CURRENCY),
        (has_orig & (parse_fee_object("original_entry_fee")["currency"] != F.col("_room_fee_cur")),
         codes.ISSUE_FEE_CURRENCY),
    )
    return j.withColumn("issue_type", issue).select(*plays.columns, "issue_type")


def validate_idents(idents: DataFrame, players: DataFrame) -> DataFrame:
    """One row per (user, identity value), labelled with rule 11 or 12 (user has several rows)."""
    one = newest_rows(idents.dropDuplicates(), ["user_id", "ident_value"]).drop("_conflict")
    users = user_status(players).select("user_id", "_valid")
    per_user = one.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"))
    j = one.join(users, "user_id", "left").join(per_user, "user_id")
    issue = first_failure(
        (~F.coalesce(F.col("_valid"), F.lit(False)), codes.ISSUE_INVALID_USER),
        (F.col("_rows") > 1, codes.ISSUE_SEVERAL_IDENTITIES),
    )
    return j.withColumn("issue_type", issue).select(*idents.columns, "issue_type")


def backfill_app_id(ledger: DataFrame, players: DataFrame, apps: DataFrame) -> DataFrame:
    """Replace a NULL or empty app id by each app of the user's company (a company with several apps fans out)."""
    missing = F.col("app_id").isNull() | (F.col("app_id") == "")
    users = current_users(players).select("user_id", "company_id")
    company_apps = apps.select("company_id", F.col("app_id").alias("_fill"))
    fill = (ledger.filter(missing).join(users, "user_id", "left")
            .join(company_apps, "company_id", "left")
            .withColumn("app_id", F.col("_fill")).select(*ledger.columns))
    return ledger.filter(~missing).unionByName(fill)


def validate_ledger(ledger: DataFrame, players: DataFrame, apps: DataFrame) -> DataFrame:
    """Backfilled ledger rows labelled with rules 11, 12 and 21 (an id on several rows after backfill)."""
    rows = backfill_app_id(ledger.dropDuplicates(), players, apps)
    users = user_status(players)
    company_apps = apps.select("company_id", "app_id").distinct().withColumn("_app_ok", F.lit(True))
    per_id = rows.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    j = (rows.join(users, "user_id", "left").join(company_apps, ["company_id", "app_id"], "left")
         .join(per_id, "id"))
    issue = first_failure(
        (~F.coalesce(F.col("_valid"), F.lit(False)), codes.ISSUE_INVALID_USER),
        (F.col("_app_ok").isNull(), codes.ISSUE_USER_APP),
        (F.col("_n") > 1, codes.ISSUE_DUPLICATE),
    )
    return j.withColumn("issue_type", issue).select(*ledger.columns, "issue_type")


def known_wallets(idents: DataFrame, players: DataFrame) -> DataFrame:
    """Identity values of valid users: one column `ident_value`."""
    valid = user_status(players).filter("_valid").select("user_id")
    return idents.join(valid, "user_id", "left_semi").select("ident_value").distinct()


def validate_payments(payments: DataFrame, idents: DataFrame, players: DataFrame) -> DataFrame:
    """Newest version of each payment labelled with rule 11 (unknown wallet) or 21 (conflicting versions)."""
    cur = newest_rows(payments, ["id"])
    wallets = known_wallets(idents, players).withColumn("_known", F.lit(True))
    j = cur.join(wallets, "ident_value", "left")
    issue = first_failure(
        (F.col("_known").isNull(), codes.ISSUE_UNKNOWN_WALLET),
        (F.col("_conflict"), codes.ISSUE_DUPLICATE),
    )
    return j.withColumn("issue_type", issue).select(*payments.columns, "issue_type")


def accepted(labelled: DataFrame, columns: list[str]) -> DataFrame:
    return labelled.filter(F.col("issue_type").isNull()).select(*columns)


def quarantined(labelled: DataFrame) -> DataFrame:
    return labelled.filter(F.col("issue_type").isNotNull())


def scope_to_apps(df: DataFrame, apps: DataFrame) -> DataFrame:
    """Every row once per occurrence with `kept` = its app id is on the allow list (NULL app ids are not)."""
    allow = apps.select("app_id").distinct().withColumn("_allowed", F.lit(True))
    return df.join(allow, "app_id", "left").withColumn(
        "kept", F.coalesce(F.col("_allowed"), F.lit(False))).drop("_allowed")


def schema_snapshot(tables: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """One row per landed table column: name, type, ordinal, and for decimals precision and scale."""
    rows = []
    for name, df in sorted(tables.items()):
        for i, f in enumerate(df.schema.fields, start=1):
            dtp = f.dataType
            prec = dtp.precision if isinstance(dtp, T.DecimalType) else None
            scale = dtp.scale if isinstance(dtp, T.DecimalType) else None
            rows.append((name, f.name, dtp.simpleString(), i, prec, scale))
    spark = next(iter(tables.values())).sparkSession
    snap = spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, ordinal int, "
              "numeric_precision int, numeric_scale int")
    return snap.withColumn("snapshot_at", F.lit(as_of).cast("timestamp_ntz"))


def schema_drift(snapshot: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Columns added or retyped since the previous snapshot (dropped columns are not reported)."""
    keys = ["table_name", "column_name", "data_type", "numeric_precision", "numeric_scale"]
    if previous is None:
        changed = snapshot
    else:
        prev = previous.select(*keys)
        cond = None
        for k in keys:
            c = snapshot[k].eqNullSafe(prev[k])
            cond = c if cond is None else cond & c
        changed = snapshot.join(prev, cond, "left_anti")
    if previous is None:
        kind = F.lit("added")
    else:
        known = previous.select("table_name", "column_name").distinct().withColumn("_known", F.lit(True))
        changed = changed.join(known, ["table_name", "column_name"], "left")
        kind = F.when(F.col("_known"), F.lit("retyped")).otherwise(F.lit("added"))
    return changed.withColumn("change", kind).select(*snapshot.columns, "change")


def hash_change_capture(previous: DataFrame | None, current: DataFrame, keys: list[str],
                        as_of: dt.datetime) -> DataFrame:
    """Compare a keyed snapshot with the previous one by hashes.

    New keys get created_at = updated_at = as_of; changed rows keep their
    previous created_at and get updated_at = as_of; unchanged rows are
    omitted.  Rows are matched on the key hash only, so a changed row is
    never mistaken for a new one.
    """
    value_cols = [c for c in current.columns]
    cur = current.select(
        "*",
        F.sha2(F.to_json(F.struct(*keys)), 256).alias("key_hash"),
        F.sha2(F.to_json(F.struct(*value_cols)), 256).alias("row_hash"),
    )
    now = F.lit(as_of).cast("timestamp_ntz")
    if previous is None:
        return cur.withColumn("created_at", now).withColumn("updated_at", now).withColumn("change", F.lit("new"))
    prev = previous.select("key_hash", F.col("row_hash").alias("_prev_hash"),
                           F.col("created_at").alias("_prev_created"))
    j = cur.join(prev, "key_hash", "left").filter(
        F.col("_prev_hash").isNull() | (F.col("_prev_hash") != F.col("row_hash")))
    return j.select(
        *cur.columns,
        F.coalesce(F.col("_prev_created"), now).alias("created_at"),
        now.alias("updated_at"),
        F.when(F.col("_prev_hash").isNull(), F.lit("new")).otherwise(F.lit("changed")).alias("change"),
    )


def row_code(columns: list[str]) -> dict[str, F.Column]:
    """Two 64-bit hashes that stand for a row's values, so that rows are compared without carrying their text.

    Hashing skips NULLs, so which values are NULL is hashed, too.
    """
    values = [F.col(c) for c in columns]
    nulls = [v.isNull() for v in values]
    return {"_code": F.xxhash64(*values, *nulls), "_code2": F.xxhash64(F.lit(1), *nulls, *values)}


def reconcile_late_rows(source: DataFrame, keys: list[str], cursor_col: str, cursor: dt.datetime,
                        landed: list[DataFrame], compare: list[str] | None = None) -> DataFrame:
    """Current source rows at or before the cursor that none of the landed tables holds.

    Catches rows inserted late behind the cursor and rows edited in place (not
    deletes).  Only the newest version of each key counts, so versions that a
    newer row replaced are not late.  Rows are compared on `compare` (all
    columns by default), where NULL equals NULL.
    """
    compare = compare or source.columns
    current = newest_rows(source, keys, cursor_col).drop("_conflict").filter(
        F.col(cursor_col) <= F.lit(cursor).cast("timestamp_ntz"))
    if not landed:
        return current
    known = landed[0].select(*compare)
    for table in landed[1:]:
        known = known.unionByName(table.select(*compare))
    code = row_code(sorted(compare))
    return current.withColumns(code).join(known.select(*[c.alias(name) for name, c in code.items()]), [*code],
                                          "left_anti").drop(*code)


def assemble_retry_batch(new_rows: DataFrame, late_rows: DataFrame, source: DataFrame, quarantine: DataFrame,
                         keys: list[str], cursor_col: str = "updated_at", siblings: list[str] | None = None) -> DataFrame:
    """The current source rows of every key that is new, late or quarantined, as one distinct batch.

    A key's rows that share its newest time all come along, so that conflicts
    stay visible.  `siblings` names the columns by which rows are judged
    together, where that is more than the key.  The caller empties the
    quarantine table after this batch is validated.
    """
    by = siblings or keys
    touched = (new_rows.select(*by).unionByName(late_rows.select(*by)).unionByName(quarantine.select(*by)).distinct())
    rows = source.join(touched, by, "left_semi").select(*source.columns)
    newest = F.max(cursor_col).over(Window.partitionBy(*keys))
    return rows.withColumn("_newest", newest).filter(F.col(cursor_col) == F.col("_newest")).drop("_newest").distinct()
