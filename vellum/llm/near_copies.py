"""Exact n-gram Jaccard join with signature trees.

A document is the set of its distinct word shingles. Two documents link when the sets' Jaccard
similarity reaches the threshold; the join returns the groups that links connect.

1. Documents with equal sets form one class, so exact copies cost one row.
2. Classes meet by routes. A class' sketch is the start of its shingle hashes in ascending order;
   a route is a pair of neighbours in the sketch. Sets with a similarity of 0.75 share no
   route with a chance below 1e-11 (small sets: never), as the smallest hashes of their union
   would have to alternate between shared and unshared ones. All candidates are verified on
   the whole texts.
3. Each class is first compared with the class of most exact copies on each of its routes. That links most
   of a large group of near copies by a number of comparisons in proportion to its size.
4. On routes where several groups still meet, a signature tree is built over the classes: its
   nodes hold the OR of token bitmaps, the range of set sizes and whether all classes are in one
   group. Walking the tree against itself drops pairs of nodes that cannot overlap enough or are
   in the same group; the remaining pairs of classes are verified. A crowded route is cut
   into blocks of bounded length, by size, and each pair of blocks has a tree of its own, so no
   task holds a whole route.

Words are maximal runs of characters other than ASCII white space, with A-Z in lower case. A
text of fewer words than a shingle has is one shingle; a null text, or one without words, is empty
and links with nothing. Rows that repeat an id are separate documents. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.tables import broadcast_if_small, components, stored
from vellum.llm.words import mix, shingle_sets, slices

#: Length of the sketches that routes and bitmaps are made from.
SKETCH = 48
#: Bits of a bitmap, and children per node of a signature tree.
BITS, FANOUT = 4096, 8
#: Most classes of a route in one block, and pairs found before they are passed on.
BLOCK, PASS_ON = 1024, 1 << 20

def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def shingle_classes(docs: DataFrame, width: int = 5) -> DataFrame:
    """``doc_id, text_hash, n_shingles, print_a, print_b, sketch`` of each document.

    Equal ``n_shingles``, ``print_a`` and ``print_b`` mean equal sets.
    """
    def run(batches):
        for batch in slices(batches):
            values, at = shingle_sets(batch.column("text"), width)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(v, dtype=np.uint64)]) for v in (values, mix(values ^ np.uint64(0x5DEECE66D)))]
            size = np.diff(at)
            head = np.minimum(size, SKETCH)
            ends = np.concatenate([[0], np.cumsum(head)])
            pick = np.arange(ends[-1]) + np.repeat(at[:-1] - ends[:-1], head)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(size), *[_longs(s[at[1:]] - s[at[:-1]]) for s in sums],
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), _longs(values[pick]))],
                names=["doc_id", "text_hash", "n_shingles", "print_a", "print_b", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(run, f"doc_id {kind}, text_hash long, n_shingles long, print_a long, print_b long, sketch array<long>"))


def _routes(nodes: DataFrame) -> DataFrame:
    """``route, node, copies`` for each pair of neighbours in a class' sketch."""
    def run(batches):
        for batch in batches:
            lists = batch.column("sketch")
            at = lists.offsets.to_numpy()
            values = lists.values.to_numpy().view(np.uint64)[at[0]: at[-1]]
            size = np.diff(at)
            owner = np.repeat(np.arange(len(size)), size)
            pair = np.flatnonzero(owner[1:] == owner[:-1])
            route = mix(mix(values[pair]) + values[pair + 1])
            own = batch.select(["node", "copies"]).take(pa.array(owner[pair]))
            yield pa.RecordBatch.from_arrays([_longs(route), *own.columns], names=["route", "node", "copies"])

    return nodes.select("node", "copies", "sketch").mapInArrow(run, "route long, node long, copies long")


def _meetings(routes: DataFrame) -> DataFrame:
    """``route, node, lead`` for the rows whose route has another row; ``lead`` is the route's class of most documents."""
    along = Window.partitionBy("route").orderBy(F.desc("copies"), "node")
    return (routes.select("route", "node", F.first("node").over(along).alias("lead"), F.lead("node").over(along).alias("next"))
            .where("lead <> node or next is not null").drop("next"))


def _marks(texts: DataFrame, width: int) -> DataFrame:
    """``node, n_shingles, bitmap`` of each class: every shingle sets one of :data:`BITS` bits."""
    def run(batches):
        for batch in slices(batches):
            values, at = shingle_sets(batch.column("text"), width)
            n = batch.num_rows
            bits = np.zeros(n * BITS, bool)
            bits[np.repeat(np.arange(n) * BITS, np.diff(at)) + (mix(values) % np.uint64(BITS)).astype(np.int64)] = True
            packed = pa.py_buffer(np.packbits(bits).tobytes())
            bitmap = pa.Array.from_buffers(pa.binary(BITS // 8), n, [None, packed]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(np.diff(at)), bitmap],
                                             names=["node", "n_shingles", "bitmap"])

    return texts.select("node", "text").mapInArrow(run, "node long, n_shingles long, bitmap binary")


def _words_of(bitmaps: pa.ChunkedArray | pa.Array) -> np.ndarray:
    bitmaps = bitmaps.combine_chunks() if isinstance(bitmaps, pa.ChunkedArray) else bitmaps
    fixed = bitmaps.cast(pa.binary(BITS // 8))
    words = np.frombuffer(fixed.buffers()[1], np.uint64).reshape(-1, BITS // 64)
    return words[fixed.offset: fixed.offset + len(fixed)]


def _may_reach(x: np.ndarray, y: np.ndarray, spare: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether bitmaps ``x`` and ``y`` leave room for enough common shingles.

    Common shingles set common bits. There are at most as many of them as common bits, plus
    ``spare``: the shingles of one side that share a bit with another one. ``sizes`` is the sum
    of both set sizes, of which similar sets have percent / (100 + percent) in common.
    """
    room = np.empty(len(x), np.int64)
    for i in range(0, len(x), 1 << 13):
        room[i: i + (1 << 13)] = np.bitwise_count(x[i: i + (1 << 13)] & y[i: i + (1 << 13)]).sum(axis=1, dtype=np.int64)
    return (100 + percent) * (room + spare) >= percent * sizes


def signature_tree_pairs(size: np.ndarray, group: np.ndarray, bitmap: np.ndarray, percent: int, side: np.ndarray | None = None) -> np.ndarray:
    """Pairs of rows, as an array of shape (n, 2), that may be similar and are in different groups.

    Rows are the leaves of a tree, ordered by size and group. A node keeps the OR of its
    bitmaps, its range of sizes and its group if it has only one. The tree is walked against
    itself level by level; a pair of nodes goes on only while some pair of leaves below could pass.
    With ``side``, 0 or 1 for each row, only pairs of rows on different sides count.
    """
    order = np.lexsort((group, size) if side is None else (group, size, side))
    bitmap, size, group = bitmap[order], size[order], group[order]
    left = len(size) if side is None else int(np.count_nonzero(side == 0))
    spare = size - np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64)
    levels = [(bitmap, size, size, spare, group, group)]
    while len(levels[-1][1]) > FANOUT:
        bits, low, high, spare, first, last = levels[-1]
        cut = np.arange(0, len(low), FANOUT)
        levels.append((np.bitwise_or.reduceat(bits, cut), np.minimum.reduceat(low, cut), np.maximum.reduceat(high, cut),
                       np.maximum.reduceat(spare, cut), np.minimum.reduceat(first, cut), np.maximum.reduceat(last, cut)))
    a, b = np.triu_indices(len(levels[-1][1]))
    for depth in range(len(levels) - 1, -1, -1):
        bits, low, high, spare, first, last = levels[depth]
        fits = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
        fits &= ~((first[a] == last[a]) & (first[b] == last[b]) & (first[a] == first[b]))
        if side is not None:
            # Rows below node i are i * FANOUT ** depth and those after it; a is never after b.
            fits &= (a * FANOUT ** depth < left) & ((b + 1) * FANOUT ** depth > left)
        a, b = a[fits], b[fits]
        kept = [np.zeros(0, bool)]
        for i in range(0, len(a), 1 << 16):
            x, y = a[i: i + (1 << 16)], b[i: i + (1 << 16)]
            kept.append(_may_reach(bits[x], bits[y], np.minimum(spare[x], spare[y]), low[x] + low[y], percent))
        kept = np.concatenate(kept)
        a, b = a[kept], b[kept]
        if depth:
            wide = len(levels[depth - 1][1])
            i, j = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
            x, y = (a[:, None] * FANOUT + i).ravel(), (b[:, None] * FANOUT + j).ravel()
            real = (x <= y) & (y < wide)
            a, b = x[real], y[real]
    return np.stack([order[a], order[b]], axis=1)[a != b]


def _block_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """``route, low, high, side, node, n_shingles, component``: the classes of each pair of blocks that may hold similar ones.

    ``rows`` has ``route, node, n_shingles, component``. Blocks of a route are numbered by size; ``side`` is 0 in block
    ``low`` and 1 in another block ``high``.
    """
    along = Window.partitionBy("route").orderBy("n_shingles", "component", "node")
    blocks = stored(rows.select("route", "node", "n_shingles", "component", F.floor((F.row_number().over(along) - 1) / BLOCK).alias("block")), "route-blocks")
    spans = blocks.groupBy("route", "block").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"),
                                                 F.min("component").alias("first"), F.max("component").alias("last"))
    pairs = (spans.alias("x").join(spans.alias("y"), (F.col("x.route") == F.col("y.route")) & (F.col("x.block") <= F.col("y.block")))
             .where(f"100 * x.most >= {percent} * y.least and not (x.first = x.last and y.first = y.last and x.first = y.first)")
             .select("x.route", F.col("x.block").alias("low"), F.col("y.block").alias("high")))
    sides = F.when(F.col("low") == F.col("high"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))
    sided = pairs.withColumn("side", F.explode(sides)).withColumn("block", F.when(F.col("side") == 0, F.col("low")).otherwise(F.col("high")))
    return blocks.join(sided, ["route", "block"]).select("route", "low", "high", "side", "node", "n_shingles", "component")


def _tree_pairs(rows: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of classes in different groups found by the signature tree of each pair of blocks of a route."""
    def starts(table: pa.Table) -> np.ndarray:
        keys = np.stack([table[c].to_numpy() for c in ("route", "low", "high")])
        return np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1])

    def passed(found: list[np.ndarray]) -> pa.RecordBatch:
        both = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 1]), pa.array(both[:, 0])], names=["a", "b"])

    def pairs_of(table: pa.Table):
        node, side = table["node"].to_numpy(), table["side"].to_numpy()
        across = table["low"].to_numpy() != table["high"].to_numpy()
        size, group, bitmap = table["n_shingles"].to_numpy(), table["component"].to_numpy(), _words_of(table["bitmap"])
        cut = [*starts(table).tolist(), len(node)]
        found, n = [np.empty((0, 2), np.int64)], 0
        for i, j in zip(cut[:-1], cut[1:]):
            found.append(node[i:j][signature_tree_pairs(size[i:j], group[i:j], bitmap[i:j], percent, side[i:j] if across[i] else None)])
            n += len(found[-1])
            if n > PASS_ON:
                yield passed(found)
                found, n = found[:1], 0
        yield passed(found)

    def run(batches):
        # A batch's last pair of blocks may go on in the next one and waits for it.
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            last = int(starts(table)[-1])
            if last:
                yield from pairs_of(table.slice(0, last))
            held = table.slice(last)
        if held is not None and held.num_rows:
            yield from pairs_of(held)

    key = ["route", "low", "high"]
    return (_block_pairs(rows, percent).join(marks.select("node", "bitmap"), "node").repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(run, "a long, b long").distinct())


def _possible(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose bitmaps and sizes allow enough common shingles."""
    def run(batches):
        for batch in batches:
            x, y = _words_of(batch.column("bitmap_a")), _words_of(batch.column("bitmap_b"))
            size = [batch.column(c).to_numpy() for c in ("size_a", "size_b")]
            spare = np.minimum(*[s - np.bitwise_count(m).sum(axis=1, dtype=np.int64) for s, m in zip(size, (x, y))])
            keep = _may_reach(x, y, spare, size[0] + size[1], percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    side = lambda k: marks.select(F.col("node").alias(k), F.col("bitmap").alias(f"bitmap_{k}"), F.col("n_shingles").alias(f"size_{k}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(f"100 * size_a >= {percent} * size_b and 100 * size_b >= {percent} * size_a")
            .select("a", "b", "bitmap_a", "bitmap_b", "size_a", "size_b").mapInArrow(run, "a long, b long"))


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole texts are similar."""
    def run(batches):
        for batch in slices(batches, "text_a"):
            # Neighbouring rows often have the same text on one side; it is shingled once.
            sets = []
            for side in ("text_a", "text_b"):
                coded = batch.column(side).dictionary_encode()
                values, at = shingle_sets(coded.dictionary, width)
                sets.append((values, at, coded.indices.to_numpy()))
            (va, fa, ia), (vb, fb, ib) = sets
            keep = []
            for x, y in zip(ia, ib):
                p, q = va[fa[x]: fa[x + 1]], vb[fb[y]: fb[y + 1]]
                both = len(np.intersect1d(p, q, assume_unique=True))
                keep.append(100 * both >= percent * (len(p) + len(q) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda k: texts.select(F.col("node").alias(k), F.col("text").alias(f"text_{k}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def jaccard_groups(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component, component_id`` of each document.

    ``component`` numbers the groups and is null for documents without shingles. ``component_id`` is
    the smallest id that links reach, the document's own included.
    """
    prints = stored(shingle_classes(docs, width), "shingle-prints")
    same = ["n_shingles", "print_a", "print_b"]
    classes = (prints.where("n_shingles > 0").groupBy(*same)
               .agg(F.count("*").alias("copies"), F.min("doc_id").alias("low_id"),
                    F.min(F.struct("doc_id", "text_hash")).alias("one"), F.first("sketch").alias("sketch")))
    nodes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "shingle-classes")
    meetings = stored(_meetings(_routes(nodes)), "shingle-routes")

    met = stored(nodes.join(meetings.select("node").distinct(), "node", "left_semi").select("node", "one"), "shingle-met")
    hashed = docs.select(F.col("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    met = broadcast_if_small(met)
    texts = stored(hashed.join(met, hashed["doc_id"].eqNullSafe(met["one.doc_id"]) & (hashed["text_hash"] == met["one.text_hash"]))
                   .select("node", "text"), "shingle-texts")

    led = stored(meetings.where("lead <> node").select(F.greatest("node", "lead").alias("a"), F.least("node", "lead").alias("b")).distinct(), "led-pairs")
    marks = stored(_marks(texts, width), "shingle-marks")
    links = stored(_verified(_possible(led, marks, percent), texts, width, percent), "links")
    grouped = meetings.join(components(links), "node", "left").select("route", "node", F.coalesce("component", "node").alias("component"))
    mixed = grouped.groupBy("route").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = (grouped.join(mixed.select("route"), "route", "left_semi")
            .join(marks.select("node", "n_shingles"), "node"))
    more = _verified(_tree_pairs(rest, marks, percent).join(led, ["a", "b"], "left_anti"), texts, width, percent)
    found = components(links.unionAll(more))

    placed = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = placed.groupBy("component").agg(F.min("low_id").alias("component_id"))
    by_class = placed.join(lowest, "component").select(*same, "component", "component_id")
    return (prints.join(by_class, same, "left")
            .select("doc_id", "text_hash", "n_shingles", "component",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns.

    Documents without words are in no group and stay. Of rows that repeat both id and text one stays.
    """
    groups = stored(jaccard_groups(docs, width, percent), "near-copy-groups")
    rows = groups.where("component is not null").groupBy("component", "doc_id", "text_hash").agg(F.count("*").alias("times"))
    first = rows.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash", "times")).alias("one")).select("one.*")
    lone = groups.where("component is null").select("doc_id", "text_hash", F.lit(1).cast("long").alias("times")).distinct()
    stay = stored(first.unionAll(lone), "near-copy-survivors")
    chosen = broadcast_if_small(stay.select(F.col("doc_id").alias("stay_id"), F.col("text_hash").alias("stay_hash"), "times"))
    kept = (docs.select(F.struct("*").alias("doc"))
            .join(chosen, F.col("doc.doc_id").eqNullSafe(F.col("stay_id")) & (F.xxhash64("doc.text") == F.col("stay_hash"))))
    if stay.where("times > 1").isEmpty():
        return kept.select("doc.*")
    repeated = kept.where("times > 1").dropDuplicates(["stay_id", "stay_hash"])
    return kept.where("times = 1").unionAll(repeated).select("doc.*")
