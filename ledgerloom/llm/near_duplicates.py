"""Near duplicates: an exact Jaccard self-join of word 5-grams, found through an R-tree of count vectors.

Two texts link when their sets of 5-word shingles have a Jaccard similarity of
0.75 or more; the result is the connected component of each document.

1. Texts with equal sets are one node from the start, so exact copies are never
   compared.
2. Linked sets share at least one of the first quarter of their shingles in any
   common order (rare ones first here).  These are dealt by shingle; in each
   group of nodes that share one, every node is compared with one leader only,
   the node with the least unusual text.  That joins nearly all copies in work
   that grows with the input.
3. What may still be missing are links between nodes that share a shingle but
   not a component.  Shingles are hashed into 256 classes and a node's class
   counts are a point.  Summed minima of coordinates bound the overlap of two
   sets, and of all sets below two tree nodes, so an R-tree over a group's
   points leaves few pairs to compare.  Large groups are dealt in blocks.

How many shingles of the first quarters two sets must share follows from their
sizes; for sets of like size it is a tenth of them.  Pairs that meet less often,
such as long texts with a few common phrases, are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.wordcodes import Words, mix, pieces, run_codes
from ledgerloom.sources.sinks import new_job_folder

SHINGLE_WORDS = 5
PERCENT = 75
CLASSES = 256
# Long sets also have counts in finer classes, as they fill the coarse ones evenly.
FINE_CLASSES = 2048
LONG = 1500
# Counts are stored in 16 bits; a full count stands for any number.
FULL = (1 << 16) - 1
LEAF = 16
# Nodes of one block when the nodes that share a shingle are too many for one tree.
BLOCK = 2000
# Shingles counted at once when looking for frequent ones, the count from which they are reported,
# and how many are ranked.  They order the shingles and have no influence on the result.
COUNTED_AT_ONCE = 1 << 22
REPORTED_FROM = 4
RANKED = 1 << 16
# Shingles are dealt to so many tasks at least.
LEAST_TASKS = 64


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; the whole text if it is shorter, nothing if it is empty."""
    codes, at = words.ngrams(size)
    first = np.searchsorted(at, words.first)
    for i in range(len(words)):
        if first[i] < first[i + 1]:
            yield np.unique(codes[first[i]: first[i + 1]])
        else:
            own = words.codes[words.first[i]: words.first[i + 1]]
            yield run_codes(own, len(own)) if len(own) else own


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def _frequent(docs: DataFrame, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and the binary logarithm of how often each was counted."""
    def count(held: list[np.ndarray]) -> pa.RecordBatch:
        codes, counts = np.unique(np.concatenate(held), return_counts=True)
        often = counts >= REPORTED_FROM
        return pa.RecordBatch.from_arrays([pa.array(codes[often].view(np.int64)), pa.array(counts[often])],
                                          names=["code", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, words in pieces(batch.column(0), lower=True):
                held.append(words.ngrams(SHINGLE_WORDS)[0])
                if sum(map(len, held)) > COUNTED_AT_ONCE:
                    yield count(held)
                    held = []
        if held:
            yield count(held)

    rows = (docs.select(text).mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "code").limit(RANKED).toPandas().sort_values("code"))
    codes = rows["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    return codes[order], np.log2(rows["n"].to_numpy(float))[order].astype(np.uint64)


def _ranked(codes: np.ndarray, frequent: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Shingles as sortable keys, the frequent ones last."""
    keys = codes >> np.uint64(8)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, codes), len(frequent) - 1)
        keys |= np.where(frequent[at] == codes, ranks[at] + np.uint64(1), np.uint64(0)) << np.uint64(56)
    return np.sort(keys)


def _nodes(docs: DataFrame, key: str, text: str, frequent: np.ndarray, ranks: np.ndarray) -> DataFrame:
    """For each document its node, set size, class counts and the shingles that a linked set must share.

    `usual` is the share of frequent shingles, from 0 to 255.
    """
    def classes(codes: np.ndarray, count: int) -> bytes:
        found = np.bincount((codes & np.uint64(count - 1)).astype(np.int64), minlength=count)
        return np.minimum(found, FULL).astype("<u2").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in pieces(batch.column(1), lower=True):
                nodes, sizes, usual, counts, fine, firsts = [], [], [], [], [], []
                for codes in shingle_sets(words):
                    sizes.append(len(codes))
                    if not len(codes):
                        for column in (nodes, usual, counts, fine, firsts):
                            column.append(None)
                        continue
                    nodes.append(int(mix(codes).sum(dtype=np.uint64).view(np.int64)))
                    counts.append(classes(codes, CLASSES))
                    fine.append(classes(codes, FINE_CLASSES) if len(codes) > LONG else None)
                    keys = _ranked(codes, frequent, ranks)
                    usual.append(255 * int((keys >> np.uint64(56) > 0).sum()) // len(codes))
                    firsts.append(keys[: len(codes) // 4 + 1].astype("<u8").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(words)), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(usual, pa.int64()), pa.array(counts, pa.binary()), pa.array(fine, pa.binary()),
                     pa.array(firsts, pa.binary())],
                    names=["id", "node", "size", "usual", "counts", "fine", "firsts"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"id {kind}, node long, size long, usual long, counts binary, fine binary, firsts binary")


def _binaries(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Slices of an array of 8-byte values as a binary column."""
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1,
                                 [None, pa.py_buffer((edges * 8).astype(np.int32)), pa.py_buffer(values)])


def _long_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a binary column of 8-byte values, and the length of each row."""
    column = column.cast(pa.large_binary())
    edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[edges[0]: edges[-1]]
    return np.frombuffer(data.tobytes(), np.uint64), np.diff(edges) // 8


def _shared(nodes: DataFrame) -> DataFrame:
    """(meeting, node, leader, sizes of both) for every shingle that two nodes or more must share to link.

    Nodes that meet at a shingle are told apart where their set sizes leave a gap that no link crosses.
    """
    tasks = max(LEAST_TASKS, int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, once = np.unique(batch.column(0).to_numpy(), return_index=True)
            batch = batch.take(pa.array(once))
            keys, lengths = _long_lists(batch.column(3))
            row = np.repeat(np.arange(len(lengths)), lengths)
            cell = row * tasks + (keys % np.uint64(tasks)).astype(np.int64)
            order = np.argsort(cell, kind="stable")
            cell = cell[order]
            edges = np.concatenate((np.flatnonzero(np.diff(cell, prepend=-1)), [len(cell)]))
            row = pa.array(cell[edges[:-1]] // tasks)
            yield pa.RecordBatch.from_arrays(
                [pa.array((cell[edges[:-1]] % tasks).astype(np.int32)), batch.column(0).take(row),
                 batch.column(1).take(row), batch.column(2).take(row), _binaries(keys[order], edges)],
                names=["task", "node", "size", "usual", "firsts"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            keys, lengths = _long_lists(batch.column(4))
            columns.append((keys, *[np.repeat(batch.column(c).to_numpy(), lengths) for c in (2, 1, 3)]))
        if not columns:
            return
        key, size, node, usual = (np.concatenate(column) for column in zip(*columns, strict=True))
        order = np.lexsort((node, size, key))
        key, size, node, usual = key[order], size[order], node[order], usual[order]
        other = np.ones(len(key), bool)
        other[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
        key, size, node, usual = key[other], size[other], node[other], usual[other]
        begins = np.ones(len(key), bool)
        begins[1:] = (key[1:] != key[:-1]) | (100 * size[:-1] < PERCENT * size[1:])
        edges = np.concatenate((np.flatnonzero(begins), [len(key)]))
        lengths = np.diff(edges)
        meeting = np.repeat(mix(key[edges[:-1]] + size[edges[:-1]].astype(np.uint64)).view(np.int64), lengths)
        best = np.lexsort((node, -usual, np.repeat(np.arange(len(lengths)), lengths)))[edges[:-1]]
        leader, leader_size = np.repeat(node[best], lengths), np.repeat(size[best], lengths)
        many = np.flatnonzero(np.repeat(lengths > 1, lengths))
        for at in range(0, len(many), 1 << 18):
            rows = many[at: at + (1 << 18)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column[rows]) for column in (meeting, node, leader, size, leader_size)],
                names=["meeting", "node", "leader", "size", "leader_size"])

    dealt = nodes.filter("node IS NOT NULL").select("node", "size", "usual", "firsts").mapInArrow(
        deal, "task int, node long, size long, usual long, firsts binary")
    return dealt.repartitionById(tasks, F.col("task")).mapInArrow(
        meet, "meeting long, node long, leader long, size long, leader_size long")


def _enough(overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets with this overlap, or bound of it, and this sum of sizes may link."""
    return (100 + PERCENT) * overlap.astype(np.int64) >= PERCENT * sizes


def _least_meetings(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How often sets of these sizes must meet to link.

    Of the first quarter of a set, all but the shingles that the other set lacks are shared, and the
    first shared ones stand in the first quarters of both.
    """
    overlap = -(-PERCENT * (a + b) // (100 + PERCENT))
    return np.maximum(1, np.minimum(a // 4 + 1 - a, b // 4 + 1 - b) + overlap)


def _often_enough(pairs: DataFrame) -> DataFrame:
    """The distinct pairs of (a, b, met, needed) that met as often as they needed to, over all rows."""
    return (pairs.groupBy("a", "b").agg(F.sum("met").alias("met"), F.max("needed").alias("needed"))
            .filter("met >= needed").select("a", "b"))


def _counts(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    counts = np.frombuffer(b"".join(column.to_pylist()), "<u2").astype(np.int32).reshape(-1, CLASSES)
    counts[counts == FULL] = 1 << 22
    return counts


def _overlap_bound(a: bytes, b: bytes) -> int:
    """Summed minima of two nodes' class counts, in the finest classes that both have."""
    counts = [np.frombuffer(c, "<u2").astype(np.int64) for c in (a, b)]
    coarse = min(map(len, counts))
    counts = [np.where(c == FULL, 1 << 22, c).reshape(-1, coarse).sum(axis=0) for c in counts]
    return int(np.minimum(*counts).sum())


def _possible(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose class counts allow a link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)
            bound = [_overlap_bound(a, b) for a, b in ends]
            yield batch.select([0, 1]).filter(pa.array(_enough(np.array(bound, np.int64), batch.column(2).to_numpy())))

    def end(name: str) -> DataFrame:
        return points.select(F.col("node").alias(name), F.col("size").alias(f"size_{name}"),
                             F.coalesce("fine", "counts").alias(f"counts_{name}"))

    rows = pairs.join(end("a"), "a").join(end("b"), "b")
    return rows.select("a", "b", F.col("size_a") + F.col("size_b"), "counts_a", "counts_b").mapInArrow(
        run, "a long, b long")


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose texts are similar enough, compared shingle by shingle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            left = (s for _, words in pieces(batch.column(2), lower=True) for s in shingle_sets(words))
            right = (s for _, words in pieces(batch.column(3), lower=True) for s in shingle_sets(words))
            for a, b in zip(left, right, strict=True):
                both = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(100 * both >= PERCENT * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    with_texts = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                  .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
    return with_texts.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _boxes(points: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """The leaves of an R-tree: rows split at the median of the widest coordinate until they are few."""
    rows = [np.argsort(sizes, kind="stable")]
    leaves = []
    while rows:
        part = rows.pop()
        if len(part) <= LEAF:
            leaves.append(part)
            continue
        axis = int(np.argmax(np.ptp(points[part], axis=0)))
        part = part[np.argsort(points[part, axis], kind="stable")]
        rows += [part[len(part) // 2:], part[: len(part) // 2]]
    return leaves


def close_pairs(points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs i < j of rows whose class counts allow a similarity of PERCENT, by a dual walk of the leaves.

    Sets of sizes m and n overlap in at most the summed minima of their class counts, and need an
    overlap of PERCENT / (100 + PERCENT) * (m + n).
    """
    leaves = _boxes(points, sizes)
    most = np.array([points[leaf].max(axis=0) for leaf in leaves])
    least = np.array([sizes[leaf].min() for leaf in leaves])
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, leaf in enumerate(leaves):
        for j in i + np.flatnonzero(_enough(np.minimum(most[i], most[i:]).sum(axis=1), least[i] + least[i:])):
            other = leaves[j]
            bound = np.minimum(points[leaf][:, None], points[other][None]).sum(axis=2)
            a, b = np.nonzero(_enough(bound, sizes[leaf][:, None] + sizes[other][None]))
            a, b = leaf[a], other[b]
            new = a < b if i == j else a != b
            found_a.append(np.minimum(a, b)[new])
            found_b.append(np.maximum(a, b)[new])
    return np.concatenate(found_a), np.concatenate(found_b)


def _pairs_in_small_cells(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs within cells that are too small for a tree."""
    rows = np.repeat(starts, lengths) + np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    later = np.repeat(starts + lengths, lengths) - rows - 1
    a = np.repeat(rows, later)
    return a, a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(later) - later, later)


def _unjoined_pairs(shared: DataFrame, labels: DataFrame, points: DataFrame) -> DataFrame:
    """Pairs (a, b, met, needed) of nodes that meet and may link, but are in different components so far.

    `met`, summed over a pair's rows, is how often the two met at most.
    """
    rows = shared.select("meeting", "node").join(labels, "node", "left").select(
        "meeting", "node", F.coalesce("component", "node").alias("component"))
    # Nodes that share a passage meet at many of its shingles, most of them each time.  Meetings with the same
    # least members by three hashes are one crowd, in which a pair is compared once.  Two nodes met there no
    # more often than the one that was there less.
    least = [F.min(F.xxhash64("node", F.lit(seed))) for seed in range(3)]
    mixed = (rows.groupBy("meeting").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.xxhash64(*least).alias("crowd"))
             .filter("low != high").select("meeting", "crowd"))
    crowds = rows.join(mixed, "meeting").groupBy("crowd", "node").agg(
        F.first("component").alias("component"), F.count("*").alias("times"))
    blocks = crowds.groupBy("crowd").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # In the cell of two blocks, `side` tells them apart; in a block's own cell it is 0.
    cells = (crowds.join(blocks, "crowd").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("crowd", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
                     F.signum(F.col("block") - F.col("other")).cast("int").alias("side"), "times", "node", "component")
             .join(points.select("node", "size", "counts"), "node")
             .select("cell", "side", "times", "node", "component", "size", "counts"))

    def pairs(table: pa.Table) -> pa.RecordBatch:
        cell, side, times, node, component, size = (
            table[c].to_numpy() for c in ("cell", "side", "times", "node", "component", "size"))
        counts = _counts(table["counts"])
        edges = np.concatenate(([0], np.flatnonzero(np.diff(cell)) + 1, [len(cell)]))
        lengths = np.diff(edges)

        def unjoined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            wanted = (component[a] != component[b]) & ((side[a] == 0) | (side[a] != side[b]))
            return a[wanted], b[wanted]

        small = lengths <= 2 * LEAF
        a, b = unjoined(*_pairs_in_small_cells(edges[:-1][small], lengths[small]))
        near = [np.zeros(0, bool)]
        for at in range(0, len(a), 1 << 16):
            i, j = a[at: at + (1 << 16)], b[at: at + (1 << 16)]
            near.append(_enough(np.minimum(counts[i], counts[j]).sum(axis=1), size[i] + size[j]))
        found = [(a[np.concatenate(near)], b[np.concatenate(near)])]
        for begin, end in zip(edges[:-1][~small], edges[1:][~small], strict=True):
            a, b = close_pairs(counts[begin:end], size[begin:end])
            found.append(unjoined(begin + a, begin + b))
        a, b = (np.concatenate(column) for column in zip(*found, strict=True))
        needed = _least_meetings(size[a], size[b])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.minimum(node[a], node[b])), pa.array(np.maximum(node[a], node[b])), pa.array(np.minimum(times[a], times[b])),
             pa.array(needed)], names=["a", "b", "met", "needed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Works on whole cells, which may spread over batches."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            cell = batch.column(0).to_numpy()
            cut = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            if cut or (held and held[-1].column(0)[-1].as_py() != cell[-1]):
                yield pairs(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            if len(cell):
                held.append(batch.slice(cut))
        if held:
            yield pairs(pa.Table.from_batches(held))

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        run, "a long, b long, met long, needed long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, `n_shingles` and `component_id`, the smallest key reachable by links, of every row.

    Texts are lower-cased (A-Z) and split at ASCII white space.  A text of fewer than five words is one
    shingle; a missing text or one without words has none, links with nothing and is its own component.
    Repeated rows are copies of each other.  Rows without a key are only compared as copies of others, and
    never name a component.
    """
    folder = new_job_folder(docs.sparkSession, "near-duplicates")
    nodes = _stored(_nodes(docs, key, text, *_frequent(docs, text)), folder, "nodes")
    shared = _stored(_shared(nodes), folder, "shared")
    meeting = shared.select("node").distinct()
    points = _stored(nodes.join(meeting, "node").groupBy("node").agg(
        F.min("id").alias("id"), F.first("size").alias("size"), F.first("counts").alias("counts"), F.first("fine").alias("fine")),
        folder, "points")

    def linked(pairs: DataFrame, turn: int) -> DataFrame:
        pairs = _stored(pairs, folder, f"pairs-{turn}")
        ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        wanted = points.join(ends, "node").select("id", "node")
        texts = _stored(docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
                        .join(wanted, "id").groupBy("node").agg(F.max("text").alias("text")), folder, f"texts-{turn}")
        return _stored(_linked(pairs, texts), folder, f"links-{turn}")

    overlap = f"ceil({PERCENT} * (size + leader_size) / {100 + PERCENT})"
    needed = f"greatest(1, least(size div 4 + 1 - size, leader_size div 4 + 1 - leader_size) + {overlap})"
    star = shared.filter("leader != node").selectExpr("leader AS a", "node AS b", "1 AS met", f"{needed} AS needed")
    links = linked(_possible(_often_enough(star), points), 1)
    labels = connected_components(links, f"{folder}/components-1")
    rest = linked(_possible(_often_enough(_unjoined_pairs(shared, labels, points)), points), 2)
    if not rest.isEmpty():
        labels = connected_components(links.unionByName(rest), f"{folder}/components-2")

    rows = nodes.select("id", "node", F.col("size").alias("n_shingles")).join(labels, "node", "left").select(
        "id", "n_shingles", F.coalesce("component", "node").alias("component"))
    rows = _stored(rows, folder, "rows")
    least = rows.filter("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("component_id"))
    return rows.join(least, "component", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each component, the one with the smallest key, with all its columns.

    Rows are told apart by key and text, so rows that share a key or have none are judged each by its
    own text, and of rows that repeat both, one stays.  Texts without words are alike to none but their
    repetitions.
    """
    row = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    found = near_duplicates(docs.select(row.alias("row"), text), "row", text)
    first = found.filter("row = component_id").groupBy("row").agg(F.count("*").alias("rows"))
    first = _stored(first.select("row.*", "rows"), new_job_folder(docs.sparkSession, "kept"), "first")

    def those(wanted: DataFrame) -> DataFrame:
        return docs.join(wanted, docs[key].eqNullSafe(wanted["key"]) & (F.xxhash64(docs[text]) == wanted["text"]), "left_semi")

    # Repeated rows are few, so only they are dealt by their content.
    again = those(first.filter("rows > 1"))
    once = again.select(F.struct(*[again[c] for c in docs.columns]).alias("document"), again[key].alias("key"),
                        F.xxhash64(again[text]).alias("text")).dropDuplicates(["key", "text"]).select("document.*")
    return those(first.filter("rows = 1")).unionByName(once)
