"""Validated incremental landing of the source feeds, and the checks around it.

`IncrementalLanding` runs one entity's landing cycle against a state folder:

1. read the current source rows of every key that has new rows, that is
   quarantined (retries), or whose user, wallet or room has changed since the
   last cycle, as that may change the verdict on an accepted row, too;
2. label the batch with the entity's validation rules;
3. replace the batch's keys in the accepted and the quarantine table, writing
   only the days that lose or gain a row;
4. note down the parents' state and the feed's position last.

`land` finds new rows by the files that arrived, however old the rows are, and
reads nothing if there are none.  `run` takes any rows as the feed and finds
new ones by their change time; late rows behind that cursor are then found by
comparing the feed with what has landed.  A cycle that stops half-way simply
runs again.  `landed` states what repeated cycles converge to, from one full
read of the feed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import codes
from ledgerloom.operators import fx, quality
from ledgerloom.plans.common import AS_OF
from ledgerloom.sources.arrivals import FileLog
from ledgerloom.sources.sinks import DayTable, VersionedTable, append_new_versions, new_job_folder
from ledgerloom.sources.tables import SOURCE_TABLES, Tables, table_path


@dataclass(frozen=True)
class EntitySpec:
    """How one source entity is landed."""
    name: str
    keys: tuple[str, ...]
    cursor: str
    columns: tuple[str, ...]
    # (batch, tables) -> batch rows labelled with `issue_type` (NULL = accepted)
    validate: Callable[[DataFrame, Tables], DataFrame]
    # optional expansion of accepted rows (users fan out to their company's apps)
    expand: Callable[[DataFrame, Tables], DataFrame] | None = None
    # columns by which rows are judged together, where that is more than the key
    siblings: tuple[str, ...] | None = None
    # columns that landing fills in, which therefore can't tell a late row
    filled: tuple[str, ...] = ()
    # the tables that the rules look up, and for each column that leads there the state of what it names
    lookups: tuple[str, ...] = ()
    parents: tuple[tuple[str, Callable[[Tables], DataFrame]], ...] = ()


def _plays(batch: DataFrame, t: Tables) -> DataFrame:
    return quality.validate_plays(batch, t.players, t.tenant_apps, t.game_rooms)


def _users(batch: DataFrame, t: Tables) -> DataFrame:
    return quality.validate_users(batch)


def _expand_users(ok: DataFrame, t: Tables) -> DataFrame:
    return ok.join(t.tenant_apps.select("company_id", "app_id"), "company_id")


def _idents(batch: DataFrame, t: Tables) -> DataFrame:
    return quality.validate_idents(batch, t.players)


def _ledger(batch: DataFrame, t: Tables) -> DataFrame:
    return quality.validate_ledger(batch, t.players, t.tenant_apps)


def _payments(batch: DataFrame, t: Tables) -> DataFrame:
    return quality.validate_payments(batch, t.player_idents, t.players)


def _user_state(t: Tables) -> DataFrame:
    """(key, state) of every user: company, its apps and whether the user is valid."""
    apps = t.tenant_apps.groupBy("company_id").agg(F.array_sort(F.collect_set("app_id")).alias("apps"))
    users = quality.user_status(t.players).join(apps, "company_id", "left")
    return users.select(F.col("user_id").alias("key"), F.xxhash64("company_id", "_valid", "apps").alias("state"))


def _company_state(t: Tables) -> DataFrame:
    return t.tenant_apps.groupBy(F.col("company_id").alias("key")).agg(
        F.xxhash64(F.array_sort(F.collect_set("app_id"))).alias("state"))


def _room_state(t: Tables) -> DataFrame:
    return t.game_rooms.select(F.col("room_id").alias("key"), F.xxhash64("prize_pool", "entry_fee").alias("state"))


def _wallet_state(t: Tables) -> DataFrame:
    return quality.known_wallets(t.player_idents, t.players).select(
        F.col("ident_value").alias("key"), F.lit(1).cast("long").alias("state"))


ENTITIES = {
    "game_plays": EntitySpec("game_plays", ("id",), "updated_at", tuple(quality.PLAY_COLUMNS), _plays,
                             lookups=("players", "tenant_apps", "game_rooms"),
                             parents=(("user_id", _user_state), ("room_id", _room_state))),
    "players": EntitySpec("players", ("user_id",), "updated_at", tuple(quality.USER_COLUMNS), _users,
                          _expand_users, lookups=("tenant_apps",), parents=(("company_id", _company_state),)),
    "player_idents": EntitySpec("player_idents", ("user_id", "ident_value"), "updated_at",
                                tuple(quality.IDENT_COLUMNS), _idents, siblings=("user_id",),
                                lookups=("players", "tenant_apps"), parents=(("user_id", _user_state),)),
    "money_ledger": EntitySpec("money_ledger", ("id",), "created_at", tuple(quality.LEDGER_COLUMNS), _ledger,
                               filled=("app_id",), lookups=("players", "tenant_apps"),
                               parents=(("user_id", _user_state),)),
    "wallet_payments": EntitySpec("wallet_payments", ("id",), "updated_at", tuple(quality.PAYMENT_COLUMNS),
                                  _payments, lookups=("player_idents", "players"),
                                  parents=(("ident_value", _wallet_state),)),
}


class IncrementalLanding:
    """Land one entity incrementally into `state_dir` (accepted, quarantine and cursor tables)."""

    def __init__(self, spark: SparkSession, spec: EntitySpec, state_dir: str):
        self.spark = spark
        self.spec = spec
        folder = f"{state_dir}/{spec.name}"
        self.accepted = DayTable(spark, f"{folder}/accepted")
        self.quarantine = DayTable(spark, f"{folder}/quarantine")
        self.cursor = VersionedTable(spark, f"{folder}/cursor")
        self.parents = VersionedTable(spark, f"{folder}/parents")
        self.batch = VersionedTable(spark, f"{folder}/batch")
        self.labelled = VersionedTable(spark, f"{folder}/labelled")
        self.files = FileLog(spark, f"{folder}/files")

    def stored_cursor(self):
        c = self.cursor.read()
        return None if c is None else c.agg(F.max("cursor")).first()[0]

    def _children_of_changed(self, source: DataFrame, state: DataFrame) -> list[DataFrame]:
        """The keys of source rows whose parents differ from those of the last cycle."""
        earlier = self.parents.read()
        if earlier is None:
            return []
        # One grouping finds what only one side has.
        both = state.withColumn("n", F.lit(1)).unionByName(earlier.withColumn("n", F.lit(-1)))
        changed = both.groupBy("column", "key", "state").agg(F.sum("n").alias("n")).filter("n != 0").select("column", "key").distinct()
        by = self.spec.siblings or self.spec.keys
        return [source.join(changed.filter(F.col("column") == column).select(F.col("key").alias(column)), column, "left_semi")
                .select(*by) for column, _ in self.spec.parents]

    def run(self, source: DataFrame, tables: Tables, upto=None, arrived: DataFrame | None = None) -> dict:
        """One landing cycle over `source` (optionally only rows with cursor <= `upto`, to replay history).

        `arrived` has the new rows of `source`, where they are known.
        """
        spec = self.spec
        keys, by = list(spec.keys), list(spec.siblings or spec.keys)
        if upto is not None:
            source = source.filter(F.col(spec.cursor) <= F.lit(upto))
        cur = self.stored_cursor()
        state = self.parents_now(tables)
        batch, first = source, not self.accepted.exists()
        if not first:
            q_old = self.quarantine.read()
            late = source.limit(0)
            if arrived is None:
                arrived = source.filter(F.col(spec.cursor) > F.lit(cur))
                compare = [c for c in source.columns if c in spec.columns and c not in spec.filled]
                late = quality.reconcile_late_rows(source, keys, spec.cursor, cur, [self.accepted.read(), q_old], compare)
            retried = reduce(DataFrame.unionByName, [q_old.select(*by), *self._children_of_changed(source, state)])
            batch = quality.assemble_retry_batch(arrived, late, source, retried, keys, spec.cursor, by)
        # Rows are judged from a stored batch, and the judged rows, which are read several times, are stored too.
        labelled = self.labelled.write(spec.validate(self.batch.write(batch) if not first else batch, tables))
        ok = quality.accepted(labelled, [c for c in labelled.columns if c != "issue_type"])
        if spec.expand is not None:
            ok = spec.expand(ok, tables)
        touched = labelled.select(*keys).distinct()
        self.accepted.upsert(ok.select(*spec.columns), touched, keys)
        self.quarantine.upsert(quality.quarantined(labelled), touched, keys)
        self.parents.write(state)
        batch_max = labelled.agg(F.max(spec.cursor)).first()[0]
        new_cursor = max([c for c in (cur, batch_max) if c is not None], default=None)
        if new_cursor is not None and new_cursor != cur:
            self.cursor.write(self.spark.createDataFrame([(new_cursor,)], f"cursor {self._cursor_type(source)}"))
        return {"accepted": self.landed(), "quarantine": self.quarantine.read().drop("day"), "cursor": new_cursor}

    def parents_now(self, tables: Tables) -> DataFrame:
        """(column, key, state) of all that the rules look up for this entity."""
        return reduce(DataFrame.unionByName, [state(tables).select(F.lit(column).alias("column"), "key", "state")
                                              for column, state in self.spec.parents])

    def landed(self) -> DataFrame:
        return self.accepted.read().drop("day")

    def _cursor_type(self, source: DataFrame) -> str:
        return source.schema[self.spec.cursor].dataType.simpleString()

    def land(self, root: str) -> DataFrame:
        """Land what arrived in the table folder `root` since the last time and return the accepted table.

        One cycle settles everything: it judges each row that may get another verdict by the parents as they are.
        """
        name = self.spec.name
        arrivals = self.files.look({table: table_path(root, table) for table in (name, *self.spec.lookups)})
        if arrivals:
            tables = Tables(self.spark, root)
            source = tables.get(name)
            self.run(source, tables, arrived=arrivals.rows(name) if name in arrivals else source.limit(0))
            self.files.finish(arrivals)
        return self.landed()


def landed(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The accepted table of one full read of an entity's feed."""
    spec = ENTITIES[entity]
    t = Tables(spark, root)
    labelled = spec.validate(t.get(entity), t)
    ok = quality.accepted(labelled, [c for c in labelled.columns if c != "issue_type"])
    if spec.expand is not None:
        ok = spec.expand(ok, t)
    return ok.select(*spec.columns)


def ingest_game_plays(spark: SparkSession, root: str) -> DataFrame:
    return run_landing(spark, root, "game_plays")


def ingest_players(spark: SparkSession, root: str) -> DataFrame:
    return run_landing(spark, root, "players")


def ingest_player_idents(spark: SparkSession, root: str) -> DataFrame:
    return run_landing(spark, root, "player_idents")


def ingest_money_ledger(spark: SparkSession, root: str) -> DataFrame:
    return run_landing(spark, root, "money_ledger")


def ingest_wallet_payments(spark: SparkSession, root: str) -> DataFrame:
    return run_landing(spark, root, "wallet_payments")


def scope_to_apps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.scope_to_apps(t.game_plays, t.tenant_apps).select("id", "app_id", "updated_at", "kept")


def audit_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Distinct payment row versions against an empty history, each with its row hash."""
    t = Tables(spark, root)
    return append_new_versions(None, t.wallet_payments).select("id", "status", "updated_at", "row_hash")


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Column snapshot of every landed table and the drift log against the typed landing schemas.

    The previous snapshot is the landed tables' own accepted schemas: the
    raw source columns that landing drops or retypes show up here.
    """
    t = Tables(spark, root)
    tables = {name: t.get(name) for name in SOURCE_TABLES}
    snap = quality.schema_snapshot(tables, AS_OF)
    landed_tables = {name: landed(spark, root, name) for name in ENTITIES}
    previous = quality.schema_snapshot(landed_tables, AS_OF - dt.timedelta(days=1))
    return quality.schema_drift(snap, previous)


def hash_change_capture(spark: SparkSession, root: str) -> DataFrame:
    """Change capture of the channel identifier snapshot: all spend up to mid-sheet versus the whole sheet."""
    from ledgerloom.operators import attribution
    t = Tables(spark, root)
    spend = attribution.load_ad_spend(t.ad_spend_sheet)

    def snapshot(rows):
        return rows.groupBy("tenant", "identifier").agg(
            F.min("spend_date").alias("first_spend"), F.max("spend_date").alias("last_spend"),
            F.sum("cost").alias("cost"))

    mid = spend.agg(F.percentile_approx("spend_date", 0.5)).first()[0]
    earlier = quality.hash_change_capture(None, snapshot(spend.filter(F.col("spend_date") <= F.lit(mid))),
                                          ["tenant", "identifier"], AS_OF - dt.timedelta(days=1))
    return quality.hash_change_capture(earlier, snapshot(spend), ["tenant", "identifier"], AS_OF)


def _record_key(entity: str) -> F.Column:
    keys = [F.col(k).cast("string") for k in ENTITIES[entity].keys]
    return F.concat_ws("|", *keys)


def land_feeds(spark: SparkSession, root: str, batches: int = 2) -> DataFrame:
    """Land all five feeds in arrival steps and list the route that each record took.

    One row per feed and record: `accepted`, or `quarantined` with the number
    of the first rule that its current row fails.
    """
    folder = new_job_folder(spark, "landing")
    number = F.create_map(*[F.lit(v) for pair in codes.ISSUE_NUMBERS.items() for v in pair])

    def routes(entity: str) -> DataFrame:
        accepted = run_landing(spark, root, entity, folder, batches)
        quarantine = IncrementalLanding(spark, ENTITIES[entity], folder).quarantine.read()
        failed = (quarantine.groupBy(_record_key(entity).alias("record_key"))
                  .agg(F.min(number[F.col("issue_type")]).cast("int").alias("issue")))
        passed = (accepted.select(_record_key(entity).alias("record_key")).distinct()
                  .join(failed, "record_key", "left_anti").withColumn("issue", F.lit(None).cast("int")))
        return passed.unionByName(failed).select(
            F.lit(entity).alias("feed"), "record_key",
            F.when(F.col("issue").isNull(), "accepted").otherwise("quarantined").alias("route"), "issue")

    # Each feed is judged by the source tables alone, so all land at once and fill each other's gaps.
    with ThreadPoolExecutor(len(ENTITIES)) as pool:
        return reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(routes), ENTITIES))


def run_landing(spark: SparkSession, root: str, entity: str, state_dir: str | None = None,
                batches: int = 1) -> DataFrame:
    """Land an entity incrementally in `batches` cursor steps into a state folder and return the accepted table."""
    spec = ENTITIES[entity]
    job = IncrementalLanding(spark, spec, state_dir or new_job_folder(spark, f"landing-{entity}"))
    if batches == 1:
        return job.land(root)
    t = Tables(spark, root)
    src = t.get(entity)
    qs = src.agg(F.percentile_approx(F.unix_micros(F.col(spec.cursor).cast("timestamp")),
                                     [i / batches for i in range(1, batches)])).first()[0]
    for q in qs:
        job.run(src, t, upto=F.timestamp_micros(F.lit(q)).cast("timestamp_ntz"))
    return job.run(src, t)["accepted"]
