"""Remove lines that repeat, exactly or nearly, across a corpus.

Lines are compared in lower case with single spaces. Equal lines are one line from the start. Two
others are near if their edit distance is within a tenth of the longer line. Lines meet by runs of
words: from each word on, a run takes as many words as it needs to pass a number of characters, so
that few other lines have it by chance, and each line offers the runs of the smallest hashes.
Lines that share none of these, as with a typo in every other word, are not found.
A shared run also tells the fewest edits around it, by what the characters before and after
it differ in number; only pairs that pass are compared as texts. Each line is first compared with one
line of each of its runs, which connects most of a large group; after that, lines outside the
largest group of their run are compared with all lines there that they are not connected to.
Only the first occurrence in each connected group stays, by document id and position.

Lines of fewer than five distinct words are only compared exactly. Empty lines and lines of white space
never count as repeated. Null texts have no lines. Rows that repeat both id and text share their
result; null ids come first.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.edits import within_edits
from vellum.llm.tables import broadcast_if_small, components, stored
from vellum.llm.words import hash_words, mix, slices

#: The fewest distinct words of a line that is compared nearly, and the share of a line's characters that may differ.
NEAR_WORDS, NEAR_SHARE = 5, 0.1
#: Runs by which a line meets others, and the characters that a run passes. A run has two words or more.
RUNS, RUN_CHARS = 6, 14


class Lines(NamedTuple):
    """Lines with a word, in order. ``keys`` and ``before`` have a row for each of :data:`RUNS` runs; ``has`` tells which exist."""

    text: np.ndarray
    place: np.ndarray
    print_a: np.ndarray
    print_b: np.ndarray
    n_chars: np.ndarray
    keys: np.ndarray
    before: np.ndarray
    has: np.ndarray


def read_lines(texts: pa.Array) -> Lines:
    """Prints and runs of the lines of lower-case texts. White space counts as one space between words."""
    words = hash_words(texts)
    n = len(words.hashes)
    breaks = np.flatnonzero(words.data == 10)
    first = np.unique(np.searchsorted(words.start, np.concatenate([words.text_at[:-1], breaks + 1])))
    first = first[first < n]
    size = np.diff(np.append(first, n))
    text = np.searchsorted(words.first, first, side="right") - 1
    place = np.searchsorted(breaks, words.start[first]) - np.searchsorted(breaks, words.text_at[text])
    keys, before, has = np.zeros((RUNS, len(first)), np.uint64), np.zeros((RUNS, len(first)), np.int32), np.zeros((RUNS, len(first)), bool)
    if not n:
        none = np.empty(0, np.uint64)
        return Lines(text, place, none, none, text, keys, before, has)

    line = np.repeat(np.arange(len(first)), size)
    placed = mix(words.hashes + (np.arange(n) - first[line]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    print_a, print_b = np.add.reduceat(placed, first), np.add.reduceat(mix(placed ^ np.uint64(0x5DEECE66D)), first)
    # Characters up to each word's end, with a space after every word.
    chars = np.cumsum((words.data & 0xC0) != 0x80, dtype=np.int64)
    end = np.cumsum(chars[words.end - 1] - chars[words.start] + 2)
    begin = np.concatenate([[0], end[:-1]])
    n_chars = end[first + size - 1] - begin[first] - 1

    by_line = line.astype(np.uint64) << np.uint64(40)
    ordered = np.sort(by_line | (words.hashes >> np.uint64(24)))
    distinct = np.add.reduceat(np.append(True, ordered[1:] != ordered[:-1]), first, dtype=np.int64)
    last = np.maximum(np.searchsorted(end, begin + RUN_CHARS + 1), np.arange(n) + 1)
    at = np.flatnonzero((last < (first + size)[line]) & (distinct >= NEAR_WORDS)[line])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words.hashes, dtype=np.uint64)])
    key = mix((sums[last[at] + 1] - sums[at]) * np.uint64(0x9E3779B97F4A7C15) + words.hashes[at])
    # The smallest hashes of a line with many words are nearly always below this; sorting the others would take longer.
    low = (key >> np.uint64(32)) <= (np.minimum(5 * RUNS / distinct, 1) * 0xFFFFFFFF).astype(np.uint64)[line[at]]
    at, key = at[low], key[low]
    if len(at):
        order = np.argsort(by_line[at] | (key >> np.uint64(24)))
        owner, key = line[at][order], key[order]
        new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (key[1:] != key[:-1])]))
        at, owner, key = np.minimum.reduceat(at[order], new), owner[new], key[new]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        pick = np.flatnonzero(rank < RUNS)
        cell = rank[pick], owner[pick]
        keys[cell], before[cell], has[cell] = key[pick], (begin[at] - begin[first][owner])[pick], True
    return Lines(text, place, print_a, print_b, n_chars, keys, before, has)


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, place, print_a, print_b, n_chars, key0, before0, ...`` of each line with a word.

    Equal lines have equal prints. ``key`` is the hash of a run and ``before`` the number of characters before it;
    both are null where a line has no such run.
    """
    def run(batches):
        long = lambda values, missing=None: pa.array(values.view(np.int64), mask=missing)
        for batch in slices(batches):
            lines = read_lines(batch.column("text"))
            own = batch.select(["doc_id", "text_hash"]).take(pa.array(lines.text))
            runs = [c for k, b, has in zip(lines.keys, lines.before, lines.has) for c in (long(k, ~has), pa.array(b, mask=~has))]
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(lines.place.astype(np.int32)), long(lines.print_a), long(lines.print_b),
                                              pa.array(lines.n_chars.astype(np.int32)), *runs], names=names)

    runs = [(f"key{i} long", f"before{i} int") for i in range(RUNS)]
    schema = [f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", "text_hash long", "place int", "print_a long", "print_b long", "n_chars int",
              *(c for pair in runs for c in pair)]
    names = [c.split(" ")[0] for c in schema]
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.lower("text").alias("text")).mapInArrow(run, ", ".join(schema))


def _distinct_lines(lines: DataFrame) -> DataFrame:
    """``print_a, print_b, copies, spot, n_chars, key0, before0, ...`` of each distinct line; ``spot`` hashes one of its places."""
    return (lines.withColumn("spot", F.xxhash64("text_hash", "place")).groupBy("print_a", "print_b")
            .agg(F.count("*").alias("copies"), F.min("spot").alias("spot"), F.max("n_chars").alias("n_chars"),
                 *(F.max(f"{c}{i}").alias(f"{c}{i}") for i in range(RUNS) for c in ("key", "before"))))


def _texts(docs: DataFrame, spots: DataFrame) -> DataFrame:
    """``node, line``: the texts of the lines at ``spots(node, doc_id, text_hash, place)``."""
    wanted = stored(spots.groupBy("doc_id", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("place", "node"))).alias("nodes")), "line-spots")
    raws = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").alias("d")
            .join(broadcast_if_small(wanted).alias("w"), F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("d.text_hash") == F.col("w.text_hash")))
            .select("nodes", F.posexplode(F.split("text", "\n")).alias("place", "raw"))
            .select(F.col("nodes")[F.col("place")].alias("node"), F.lower("raw").alias("raw")).where("node is not null"))
    return stored(raws.select("node", F.trim(F.regexp_replace("raw", r"[\x20\x09-\x0D]+", " ")).alias("line")), "line-texts")


def _may_be_near(x: str, y: str) -> Column:
    """Whether the characters before and after a shared run leave two lines within the edit distance."""
    return F.expr(f"abs({x}before - {y}before) + abs({x}n_chars - {x}before - {y}n_chars + {y}before)"
                  f" <= cast({NEAR_SHARE} * greatest({x}n_chars, {y}n_chars) as int)")


def _meetings(distinct: DataFrame) -> DataFrame:
    """``key, node, copies, n_chars, before`` of the lines that share a run with one they may be near to."""
    runs = F.array(*(F.struct(F.col(f"key{i}").alias("key"), F.col(f"before{i}").alias("before")) for i in range(RUNS)))
    by_length = Window.partitionBy("key").orderBy("n_chars")
    keys = (distinct.where("key0 is not null").select("node", "copies", "n_chars", F.inline(runs)).where("key is not null")
            .withColumn("shorter", F.lag("n_chars").over(by_length)).withColumn("longer", F.lead("n_chars").over(by_length))
            .where(f"n_chars - shorter <= {NEAR_SHARE} * n_chars or longer - n_chars <= {NEAR_SHARE} * longer").drop("shorter", "longer"))
    keys = stored(keys, "line-runs")
    return stored(keys.alias("x").join(keys.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.node") != F.col("y.node")) & _may_be_near("x.", "y."),
                                       "left_semi"), "line-meetings")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of lines within the edit distance; ``texts(node, line)`` has their lines."""
    def run(batches):
        for batch in slices(batches, "line_a", 1 << 18):
            left, right = (batch.column(c).to_pylist() for c in ("line_a", "line_b"))
            longer = np.maximum(*(np.fromiter(map(len, lines), np.int64, len(lines)) for lines in (left, right)))
            yield batch.select(["a", "b"]).filter(pa.array(within_edits(left, right, (NEAR_SHARE * longer).astype(np.int64))))

    text = lambda k: texts.select(F.col("node").alias(k), F.col("line").alias(f"line_{k}"))
    both = text("a").join(broadcast_if_small(stored(pairs.distinct(), "line-pairs")), "a").join(text("b"), "b")
    return stored(both.select("a", "b", "line_a", "line_b").mapInArrow(run, "a long, b long"), "line-links")


def _near_links(meetings: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect every group of near lines; ``texts(node, line)`` has the lines of ``meetings``."""
    leads = meetings.groupBy("key").agg(F.max(F.struct("copies", "node", "n_chars", "before")).alias("lead"))
    led = stored(meetings.join(leads, "key").where("node <> lead.node"), "led-lines")
    links = _confirmed(led.where(_may_be_near("", "lead.")).select(F.greatest("node", "lead.node").alias("a"), F.least("node", "lead.node").alias("b")), texts)
    grouped = stored(led.join(components(links), "node", "left")
                     .select("key", "node", "n_chars", "before", F.coalesce("component", "node").alias("component")), "line-groups")
    largest = (grouped.groupBy("key", "component").agg(F.count("*").alias("n"))
               .groupBy("key").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("groups")).where("groups > 1"))
    open_keys = stored(grouped.join(largest, "key"), "line-open-runs")
    apart = (open_keys.where("component <> largest").alias("x").join(open_keys.alias("y"), "key")
             .where((F.col("x.component") != F.col("y.component")) & _may_be_near("x.", "y."))
             .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")))
    return links.unionAll(_confirmed(apart, texts))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, place`` of every line that repeats an earlier one."""
    lines = stored(_lines(docs), "lines")
    distinct = stored(_distinct_lines(lines).withColumn("node", F.monotonically_increasing_id()), "distinct-lines")
    meetings = _meetings(distinct)

    met = meetings.select("node").distinct().withColumn("met", F.lit(True))
    wanted = stored(distinct.join(met, "node", "left").where("copies > 1 or met")
                    .select("print_a", "print_b", "node", F.when(F.col("met"), F.col("spot")).alias("text_spot")), "wanted-lines")
    found = stored(lines.join(broadcast_if_small(wanted), ["print_a", "print_b"])
                   .select("node", F.struct("doc_id", "text_hash", "place").alias("at"),
                           (F.xxhash64("text_hash", "place") == F.col("text_spot")).alias("has_text")), "found-lines")
    # Documents of equal texts have the same spots; one of them is enough.
    spots = found.where("has_text").groupBy("node").agg(F.min("at").alias("at")).select("node", "at.*")
    texts = _texts(docs, spots)

    placed = (found.select("node", "at").join(components(_near_links(meetings, texts)), "node", "left")
              .select("at", F.coalesce("component", "node").alias("component")))
    keep = placed.groupBy("component").agg(F.min("at").alias("keep"))
    return placed.join(keep, "component").where("at <> keep").select("at.*")


def line_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_lines, dropped`` of each document; ``dropped`` lists the places of repeated lines."""
    dropped = repeated_lines(docs).groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("place")).alias("dropped"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return (rows.alias("d").join(dropped.alias("x"), F.col("d.doc_id").eqNullSafe(F.col("x.doc_id")) & (F.col("d.text_hash") == F.col("x.text_hash")), "left")
            .select("d.doc_id", F.greatest("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")))
