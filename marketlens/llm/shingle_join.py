"""Exact Jaccard join of documents on their sets of five-word shingles.

Two sets that are similar enough share one of the first few shingles of each, in
any fixed order of all shingles.  So documents meet in tiles: one for each such
shingle and size band.  Frequent shingles come last in the order, which keeps
passages that many documents share out of the tiles.  In a tile, hashed bitmaps
of the sets are compared; their differing bits bound the overlap from above, and
only sets that may still be similar go to the exact intersection.

Documents with equal sets form one class and are compared once.  The first passes
compare each class with a few others that it shares most tiles with.  That joins
groups of copies, however large.  The last pass looks at all classes of a tile that are
not connected yet.  Those with a possible partner are gathered, with their exact sets,
in neighbourhoods that no link can leave; there all of them are intersected, and only
links that join two groups come out.  So no link between components is missed, and no
step has more rows than classes in its tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.batches import limit_batches
from marketlens.llm.components import connected_components
from marketlens.llm.hashing import mix, parts_of, shingle_sets
from marketlens.session import fresh_folder

SIMILARITY = (75, 100)
#: A shingle is frequent if it is in one of so many documents.
FREQUENT = 10_000
#: Shingles (8 MB) that a task counts at a time to find frequent ones.
COUNTED = 1_000_000
#: Passes in which each class is compared with a few others only, before the exhaustive one.
STAR_PASSES, PARTNERS = 2, 2
#: 64-bit words of the longest bitmap that goes into the tiles; those of larger sets are folded to this.
BRIEF = 8
#: Classes of a tile that one task compares with each other at a time.
BLOCK = 4096
#: The same for exact sets, and how many shingles they may have together (8 MB).
SET_BLOCK, SET_SHINGLES = 2048, 1_000_000
#: Ids up to this number (a few dozen MB) are sent to the scan; more are joined by a shuffle.
SMALL_IDS = 2_000_000


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for part, texts in parts_of(batch, "text"):
            yield part.column("doc_id"), shingle_sets(texts)


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles in about one of ``FREQUENT`` documents or more, sorted.

    Each task counts some thousand documents at a time and reports what occurs
    there more than once.  What is frequent in the corpus is so in some part of it.
    At most ``FREQUENT`` times the mean set size are frequent, at any corpus size.
    """

    def often(sets: list[np.ndarray]) -> pa.RecordBatch:
        keys, times = np.unique(np.concatenate(sets), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys[times > 1].view(np.int64)), pa.array(times[times > 1])], ["key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for _, sets in _sets(batches):
            held.append(np.concatenate(sets))
            if sum(map(len, held)) > COUNTED:
                yield often(held)
                held = []
        if held:
            yield often(held)

    least = max(10, docs.count() // FREQUENT)
    found = docs.select("doc_id", "text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return np.sort(found.where(F.col("n") >= least).select("key").toArrow()["key"].to_numpy().view(np.uint64))


def _width(n: int) -> int:
    """64-bit words of the bitmap of a set with n shingles: two to four bits for each."""
    return max(1, 1 << max(0, n.bit_length() - 5))


def _bitmap(found: np.ndarray) -> bytes:
    """Parity of the shingles that fall on each bit.  Two sets whose bitmaps differ
    in d bits differ in at least d shingles; halves of a bitmap can be folded by xor."""
    width = _width(len(found))
    odd = np.bincount((mix(found) % np.uint64(width * 64)).astype(np.int64), minlength=width * 64) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _folded(bits: np.ndarray, width: int) -> np.ndarray:
    return np.bitwise_xor.reduce(bits.reshape(-1, width), 0)


def _may_be_similar(sizes: np.ndarray, differ: np.ndarray) -> np.ndarray:
    """Sets with these sizes together overlap in (sizes - differ) / 2 at most;
    similar ones overlap in part / (part + whole) of their sizes at least."""
    part, whole = SIMILARITY
    return (sizes - differ) * (part + whole) >= 2 * part * sizes


def sketch(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """For each document its set's size, a digest of the set, the bitmap in
    full and in brief, and the shingles by which similar sets are found."""
    part, whole = SIMILARITY

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _sets(batches):
            digests, heads, bitmaps, briefs = [], [], [], []
            for found in sets:
                n = len(found)
                place = np.searchsorted(frequent, found)
                usual = frequent[np.minimum(place, len(frequent) - 1)] == found if len(frequent) else np.zeros(n, bool)
                head = np.concatenate([found[~usual], found[usual]])[: n - -(-n * part // whole) + 1]
                digests.append(int(mix(found + np.uint64(n)).sum(dtype=np.uint64).view(np.int64)) if n else None)
                heads.append(head.view(np.int64))
                bitmaps.append(_bitmap(found) if n else None)
                briefs.append(_folded(np.frombuffer(bitmaps[-1], np.uint64), min(_width(n), BRIEF)).tobytes() if n else None)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.int64()),
                 pa.array(heads, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary()), pa.array(briefs, pa.binary())],
                ["doc_id", "n_shingles", "digest", "head", "bits", "brief"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest long, head array<long>, bits binary, brief binary"
    )


def possible_pairs(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose bitmaps allow them to be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            differ = np.zeros(len(batch), np.int64)
            for i, (x, y) in enumerate(zip(batch.column("bits_a"), batch.column("bits_b"))):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                width = min(len(x), len(y))
                differ[i] = np.bitwise_count(_folded(x, width) ^ _folded(y, width)).sum()
            yield batch.select(["a", "b"]).filter(pa.array(_may_be_similar(sizes, differ)))

    def side(name: str) -> DataFrame:
        return classes.select(
            F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("bits").alias(f"bits_{name}")
        )

    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "bits_a", "bits_b")
    return both.mapInArrow(run, "a long, b long").distinct()


def for_scan(ids: DataFrame) -> DataFrame:
    """The ids for a join with the documents: sent to every scan if they are few
    enough, so that no text is shuffled."""
    ids = ids.checkpoint()
    return F.broadcast(ids) if ids.count() <= SMALL_IDS else ids


def _set_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its sorted ``shingles`` as bytes."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found_ids, sets in _sets(batches):
            yield pa.RecordBatch.from_arrays(
                [found_ids, pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "shingles"]
            )

    return docs.mapInArrow(hashes, "doc_id long, shingles binary")


def similar_pairs(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of document ids whose sets are similar, by exact
    intersection of the sorted sets."""
    part, whole = SIMILARITY
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                near.append(common * whole >= (len(both) - common) * part)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    sets = _set_bytes(docs.select(F.col("doc_id").cast("long"), "text").join(for_scan(ids), "doc_id", "left_semi"))
    of_a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    of_b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(of_b, "b").join(of_a, "a").select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long")


def _can_overlap(n_a: Column, reach_a: Column, n_b: Column, reach_b: Column) -> Column:
    """Whether two sets whose first common shingle is this one can be similar.
    ``reach`` counts a set's shingles from this one on in the common order."""
    part, whole = SIMILARITY
    return F.least(reach_a, reach_b) * (part + whole) >= part * (n_a + n_b)


def shared_heads(classes: DataFrame) -> DataFrame:
    """A row for each of the first shingles of each set: ``key``, ``doc_id``,
    ``n_shingles`` and ``reach``; without shingles that no other set can meet."""
    rows = classes.select(F.posexplode("head").alias("at", "key"), "doc_id", "n_shingles")
    rows = rows.select("key", "doc_id", "n_shingles", (F.col("n_shingles") - F.col("at")).alias("reach"))
    order, own = Window.partitionBy("key").orderBy("doc_id"), F.struct("n_shingles", "reach")
    near = {name: F.lag(own, step).over(order) for name, step in (("b1", 1), ("b2", 2), ("a1", -1), ("a2", -2))}
    fits = _can_overlap(F.col("n_shingles"), F.col("reach"), F.col("other.n_shingles"), F.col("other.reach"))
    pair = F.col("b2").isNull() & F.col("a2").isNull() & (F.col("b1").isNull() | F.col("a1").isNull())
    rows = rows.select("*", *[column.alias(name) for name, column in near.items()])
    return rows.withColumn("other", F.coalesce("b1", "a1")).where(F.col("other").isNotNull() & (~pair | fits)).select(
        "key", "doc_id", "n_shingles", "reach"
    )


def star_pairs(tiles: DataFrame, turn: int) -> DataFrame:
    """Pairs of each class with ``PARTNERS`` others at most: those that come before
    it, in an order that changes with ``turn``, in most of its tiles."""
    order = Window.partitionBy("key").orderBy(F.xxhash64("doc_id", F.lit(turn)), "doc_id")
    met = tiles.withColumn("near", F.lag(F.struct("doc_id", "n_shingles", "reach", "component")).over(order)).where(
        (F.col("near.component") != F.col("component"))
        & _can_overlap(F.col("n_shingles"), F.col("reach"), F.col("near.n_shingles"), F.col("near.reach"))
    )
    shared = met.groupBy(F.col("near.doc_id").alias("a"), F.col("doc_id").alias("b")).count()
    best = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("count"), "a"))
    return shared.withColumn("best", best).where(F.col("best") <= PARTNERS).select("a", "b")


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of one or more whole tiles from batches that are sorted by tile."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        tiles = rest["tile"].to_numpy()
        if len(tiles) and tiles[0] != tiles[-1]:
            last = int(np.searchsorted(tiles, tiles[-1]))
            yield rest.slice(0, last)
            rest = rest.slice(last)
    if rest is not None and len(rest):
        yield rest


def _tile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Each tile by itself, from batches that are sorted by tile."""
    for table in _whole_tiles(batches):
        starts = np.unique(table["tile"].to_numpy(), return_index=True)[1]
        for a, b in zip(starts, [*starts[1:], len(table)]):
            yield table.slice(a, b - a)


def _merge(labels: np.ndarray, places: np.ndarray) -> bool:
    """Give everything labelled like one of the places their least label."""
    old = np.unique(labels[places])
    if len(old) > 1:
        labels[np.isin(labels, old)] = old[0]
    return len(old) > 1


def _connect(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair ``a``, ``b``; a group's root is its least member."""
    while (apart := roots[a] != roots[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b]))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _folded_all(bitmaps: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All bitmaps folded to ``width`` words, and which of them were longer."""
    words = pc.binary_length(bitmaps).to_numpy() // 8
    bits = np.zeros((len(words), width), np.uint64)
    for length in np.unique(words):
        at = np.flatnonzero(words == length)
        values = np.frombuffer(b"".join(bitmaps.take(pa.array(at)).to_pylist()), np.uint64)
        bits[at] = np.bitwise_xor.reduce(values.reshape(len(at), -1, width), 1)
    return bits, words > width


def _neighbours(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the classes that have a possible partner in another component of their
    tile, by their bitmaps, and for each the least component that it reaches there over
    such partners.  ``rows`` holds whole tiles of one band, each sorted by set size.

    All tiles are compared at once: each row with the next one, then with the one after
    that, and so on, until no tile has rows of similar size that far apart.
    """
    part, whole = SIMILARITY
    tile, group, n, reach, salt = (rows[c].to_numpy() for c in ("tile", "component", "n_shingles", "reach", "salt"))
    bits, guest = _folded_all(rows["bits"], width)
    _, starts, number = np.unique(tile, return_index=True, return_inverse=True)
    across = (np.minimum.reduceat(salt, starts) != np.maximum.reduceat(salt, starts))[number]
    names, name = np.unique(group, return_inverse=True)
    owners, owner = np.unique(number * len(names) + name, return_inverse=True)
    roots, met = np.arange(len(owners)), np.zeros(len(n), bool)
    i, step = np.arange(len(n)), 0
    while len(i):
        step += 1
        i = i[: np.searchsorted(i, len(n) - step)]
        i = i[(tile[i + step] == tile[i]) & (n[i + step] * part <= n[i] * whole)]
        j = i + step
        a, b = owner[i], owner[j]
        wanted = (a != b) & ~(guest[i] & guest[j]) & ~(across[i] & (salt[i] == salt[j]))
        wanted &= np.minimum(reach[i], reach[j]) * (part + whole) >= part * (n[i] + n[j])
        wanted &= ~(met[i] & met[j] & (roots[a] == roots[b]))
        x, y = i[wanted], j[wanted]
        near = _may_be_similar(n[x] + n[y], np.bitwise_count(bits[x] ^ bits[y]).sum(1, dtype=np.int64))
        x, y = x[near], y[near]
        met[x] = met[y] = True
        _connect(roots, owner[x], owner[y])
    found = np.flatnonzero(met)
    return found, names[owners[roots[owner[found]]] % len(names)]


def possible_neighbours(tiles: DataFrame, classes: DataFrame, bitmap: str = "brief") -> DataFrame:
    """The rows of ``tiles`` whose class shares that shingle with a possible partner in
    another component, with ``root``, the least component met there.  A row may occur twice.

    ``tiles`` has ``key``, ``doc_id``, ``n_shingles``, ``reach`` and ``component``;
    ``classes`` has the bitmaps, ``brief`` or in full (``bits``).
    """
    part, whole = SIMILARITY
    open_keys = tiles.groupBy("key").agg(
        F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low != high").select("key", "members")
    # A set joins the tile of its band, and that of the next smaller band if it can be similar to a set there.
    band = F.floor(F.log2(F.greatest(F.octet_length("bits") / 8, F.lit(1)))).cast("int")
    lower = F.floor(F.col("n_shingles") * part / whole)
    smaller = F.when((band > 0) & (lower <= 16 * F.pow(F.lit(2), band)), F.array(band, band - 1))
    rows = tiles.join(open_keys, "key").join(classes.select("doc_id", "n_shingles", F.col(bitmap).alias("bits")), ["doc_id", "n_shingles"])
    rows = rows.withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int"))
    rows = rows.withColumn("band", F.explode(F.coalesce(smaller, F.array(band))))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = F.xxhash64("key", "band", F.least("salt", "other"), F.greatest("salt", "other"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_tiles(batches):
            bands = table["band"].to_numpy()
            for band in np.unique(bands):
                rows = table.filter(pa.array(bands == band))
                found, roots = _neighbours(rows, 1 << int(band))
                yield pa.RecordBatch.from_arrays([*(pa.array(rows[c].to_numpy()[found]) for c in columns), pa.array(roots)], [*columns, "root"])

    columns = ["key", "doc_id", "n_shingles", "reach", "component"]
    rows = rows.select(tile.alias("tile"), *columns, "salt", "band", "bits")
    return rows.repartition("tile").sortWithinPartitions("tile", "n_shingles").mapInArrow(
        run, "key long, doc_id long, n_shingles long, reach long, component long, root long"
    )


def _links(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar sets that join all groups which similar sets of these rows join."""
    part, whole = SIMILARITY
    doc, labels, salt = (rows[c].to_numpy() for c in ("doc_id", "component", "salt"))
    labels = labels.copy()
    sets = [np.frombuffer(value.as_buffer(), np.uint64) for value in rows["shingles"]]
    n = np.array([len(s) for s in sets])
    ends = np.cumsum(n)
    known, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    held, across = np.zeros(len(known), np.int32), salt.min() != salt.max()
    left, right = [], []
    for i in range(len(doc) - 1):
        last = int(np.searchsorted(n, n[i] * whole / part, side="right"))
        wanted = labels[i + 1 : last] != labels[i]
        if across:
            wanted &= salt[i + 1 : last] != salt[i]
        if not wanted.any():
            continue
        own = numbers[ends[i] - n[i] : ends[i]]
        held[own] = 1
        common = np.add.reduceat(held[numbers[ends[i] : ends[last - 1]]], ends[i:last - 1] - ends[i])
        held[own] = 0
        near = wanted & (common * whole >= (n[i] + n[i + 1 : last] - common) * part)
        for j in np.flatnonzero(near) + i + 1:
            if _merge(labels, np.array([i, j])):
                left.append(doc[i])
                right.append(doc[j])
    return np.array(left, np.int64), np.array(right, np.int64)


def joining_links(docs: DataFrame, near: DataFrame, classes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between components, enough to join all that similar sets join.

    A link's two ends meet in a tile, so they have the same root there, and both are in
    the neighbourhood that these roots connect.  Each neighbourhood is compared in blocks.
    """
    roots = connected_components(near.where("component != root").select(F.col("component").alias("a"), F.col("root").alias("b")).distinct())
    members = near.select("doc_id", "component").distinct().join(roots.withColumnRenamed("component", "place").withColumnRenamed("id", "component"), "component")
    members = members.join(classes.select("doc_id", "n_shingles").distinct(), "doc_id").checkpoint()
    blocks = members.groupBy("place").agg(
        F.ceil(F.greatest(F.count("*") / SET_BLOCK, F.sum("n_shingles") / SET_SHINGLES)).cast("int").alias("blocks")
    )
    sets = docs.select(F.col("doc_id").cast("long"), "text").join(for_scan(members.select("doc_id").distinct()), "doc_id", "left_semi")
    rows = members.join(blocks, "place").join(_set_bytes(sets).dropDuplicates(["doc_id", "shingles"]), "doc_id")
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = F.xxhash64("place", F.least("salt", "other"), F.greatest("salt", "other"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _tile_rows(batches):
            if len(rows) > 1:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in _links(rows)], ["a", "b"])

    rows = rows.select(tile.alias("tile"), "doc_id", "component", "salt", "shingles")
    return rows.repartition("tile").sortWithinPartitions("tile", F.octet_length("shingles")).mapInArrow(run, "a long, b long").distinct()


def join_groups(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """The groups (``id``, ``component``) after more links ``a``, ``b``.  Only one
    link between two groups is followed, however many there are."""
    if groups is None:
        return connected_components(links)
    of_a = groups.select(F.col("id").alias("a"), F.col("component").alias("of_a"))
    of_b = groups.select(F.col("id").alias("b"), F.col("component").alias("of_b"))
    between = links.join(of_a, "a", "left").join(of_b, "b", "left").select(
        F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")
    ).where("a != b").distinct()
    merged = connected_components(between)
    everyone = groups.union(merged.select("id", "id")).distinct()
    target = merged.select(F.col("id").alias("component"), F.col("component").alias("target"))
    return everyone.join(target, "component", "left").select("id", F.coalesce("target", "component").alias("component")).checkpoint()


def group_similar(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two documents are linked if their sets' Jaccard similarity is at least 0.75;
    the component is the smallest id reachable over links.  A text with fewer than
    five words has its whole word sequence as one shingle.  A document without
    words is linked with nothing.  Rows that share an id are one document for this
    purpose; a row without an id takes its copies' component, or none.
    """
    part, whole = SIMILARITY
    limit_batches(spark)
    folder = fresh_folder(spark, "shingles")
    sketch(docs, frequent_shingles(docs)).write.parquet(folder)
    sketches = spark.read.parquet(folder)

    classes = sketches.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first"))
    others = sketches.join(classes, ["digest", "n_shingles"]).where("doc_id != first").select("digest", "doc_id").distinct()
    chosen = sketches.where("n_shingles > 0 and doc_id is not null").join(for_scan(others), ["digest", "doc_id"], "left_anti")
    met = shared_heads(chosen).checkpoint()

    groups = None
    for turn in range(STAR_PASSES + 1):
        tiles = met.withColumn("component", F.col("doc_id"))
        if groups is not None:
            tiles = met.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
                "component", F.coalesce("component", "doc_id")
            )
        if turn < STAR_PASSES:
            more = similar_pairs(docs, possible_pairs(star_pairs(tiles, turn), chosen).checkpoint()).checkpoint()
        else:
            # Brief bitmaps tell short sets apart; what they leave in a tile is looked at again with full ones.
            left = possible_neighbours(tiles, chosen).drop("root").distinct().checkpoint()
            near = possible_neighbours(left, chosen, "bits").select("doc_id", "component", "root").distinct().checkpoint()
            more = joining_links(docs, near, chosen).checkpoint()
        if groups is None or more.take(1):
            groups = join_groups(groups, more)

    found = classes.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "digest", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )
    return sketches.select("doc_id", "n_shingles", "digest").join(found, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
