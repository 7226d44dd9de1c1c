"""Sharding by a hierarchical weighted hash tree.

Rows descend a tree of regions, racks and shards.  At each level every child
of the chosen node gets an exponential draw from a hash of the row's key and
the child's name, divided by the child's weight; the smallest draw wins.  A
child's draw depends on nothing but the key, its name and its weight, so a
change of weights moves rows only into or out of the subtrees whose weights
changed.  A new shard that comes as a region of its own therefore takes rows
only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.sinks import new_job_folder


@dataclass(frozen=True)
class Shard:
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def regular_layout(shards: int, racks_per_region: int = 3, shards_per_rack: int = 4) -> list[Shard]:
    """Equal shards numbered from 0, filled rack by rack and region by region."""
    per_region = racks_per_region * shards_per_rack
    return [Shard(s // per_region, s % per_region // shards_per_rack, s) for s in range(shards)]


def with_new_region(layout: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The layout with one more shard in a region of its own."""
    return [*layout, Shard(max(s.region for s in layout) + 1, 0, max(s.shard for s in layout) + 1, weight)]


def _winner(key: str, weights: dict[int, float], place: str) -> str:
    """SQL for the child with the smallest weighted draw; `place` names the parent node."""
    if len(weights) == 1:
        return str(next(iter(weights)))
    draws = []
    for child, weight in sorted(weights.items()):
        uniform = f"(shiftrightunsigned(xxhash64(`{key}`, '{place}/{child}'), 11) + 0.5D) / {float(2**53)!r}D"
        draws.append(f"struct(-ln({uniform}) / {weight!r}D AS draw, {child} AS child)")
    return f"least({', '.join(draws)}).child"


def _sum_by(shards: list[Shard], level: str) -> dict[int, float]:
    out: dict[int, float] = {}
    for s in shards:
        out[getattr(s, level)] = out.get(getattr(s, level), 0.0) + s.weight
    return out


def place(df: DataFrame, key: str, layout: list[Shard], prefix: str = "") -> DataFrame:
    """Add `region`, `rack` and `shard` (each with `prefix`) by descending the tree with the row's key.

    Rows without a key share one hash and so one shard.
    """
    region, rack, shard = (prefix + c for c in ("region", "rack", "shard"))
    racks, leaves = [], []
    for r in sorted({s.region for s in layout}):
        inside = [s for s in layout if s.region == r]
        racks.append(f"WHEN {r} THEN {_winner(key, _sum_by(inside, 'rack'), str(r))}")
        for k in sorted({s.rack for s in inside}):
            here = _sum_by([s for s in inside if s.rack == k], "shard")
            leaves.append(f"WHEN {region} = {r} AND {rack} = {k} THEN {_winner(key, here, f'{r}/{k}')}")
    return (df.withColumn(region, F.expr(_winner(key, _sum_by(layout, "region"), "root")))
            .withColumn(rack, F.expr(f"CASE {region} {' '.join(racks)} END"))
            .withColumn(shard, F.expr(f"CASE {' '.join(leaves)} END")))


def number_within(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add `slot`, a gapless number from 0 within each group, without bringing a group into one task.

    Each group is dealt over as many chunks as the session shuffles into; a chunk's rows are numbered
    in `order` behind the rows of the group's earlier chunks.  `df` is read twice, so it should be a
    stored table.
    """
    chunks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "_chunk").agg(F.count("*").alias("_n"))
              .select(group, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(group, "_chunk").orderBy(*order))
    return (dealt.withColumn("_within", within).join(starts, [group, "_chunk"])
            .withColumn("slot", F.col("_start") + F.col("_within") - 1)
            .drop("_chunk", "_start", "_within"))


def shard_documents(docs: DataFrame, layout: list[Shard], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document on a shard and show where one more shard would put it.

    Returns the key, `size` (UTF-8 bytes of the text plus 8), `text_crc32`, `law` (always `key`: the
    key and the layout decide), `region`, `rack`, `shard`, `slot` and `grown_shard`.  A missing text
    counts as empty; repeated keys land on one shard, in slots of their own; an empty table gives no
    rows; other columns are ignored.
    """
    utf8 = F.coalesce(F.encode(F.col(text), "UTF-8"), F.lit(b""))
    rows = docs.select(F.col(key), (F.octet_length(utf8) + 8).cast("long").alias("size"),
                       F.crc32(utf8).alias("text_crc32"), F.lit("key").alias("law"))
    rows = place(place(rows, key, layout), key, with_new_region(layout), "grown_")
    folder = new_job_folder(docs.sparkSession, "shards")
    rows.drop("grown_region", "grown_rack").write.parquet(folder)
    return number_within(docs.sparkSession.read.parquet(folder), "shard", [key, "text_crc32"])
