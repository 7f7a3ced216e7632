"""Versioned help-center knowledge base: snapshots, changes, history and chunking.

``kb_revisions`` is a change log: the snapshot at version v holds each document's row with
the highest version not above v, unless that row is a deletion. A snapshot is one
``max_by`` aggregate per document. The history of every version is computed in one pass:
a document can only change at a version where it has a row, so comparing each row with the
document's previous row (``lag`` over that document's own rows) gives every change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.rows import once_per


def distinct_revisions(kb: DataFrame) -> DataFrame:
    """One row per (doc_uri, version): rows equal in both are copies."""
    return once_per(kb, ["doc_uri", "version"])


def latest_version(kb: DataFrame) -> int:
    """The highest version present."""
    return kb.agg(F.max("version")).first()[0]


def snapshot(kb: DataFrame, v: int) -> DataFrame:
    """Documents as they stood at version ``v``: doc_uri, title, content, version_written, updated_at."""
    rows = distinct_revisions(kb.where(F.col("version") <= F.lit(v)))
    pick = F.max_by(F.struct("title", "content", "updated_at", "is_deleted", "version"), F.col("version"))
    return rows.groupBy("doc_uri").agg(pick.alias("r")).where(~F.col("r.is_deleted")).select(
        "doc_uri", "r.title", "r.content", F.col("r.version").alias("version_written"), "r.updated_at")


def snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Inserted, deleted and updated documents between two snapshots, with before and after values."""
    o = old.select("doc_uri", F.col("title").alias("old_title"), F.col("content").alias("old_content"),
                   F.lit(True).alias("_o"))
    n = new.select("doc_uri", F.col("title").alias("new_title"), F.col("content").alias("new_content"),
                   F.lit(True).alias("_n"))
    j = o.join(n, "doc_uri", "full")
    changed = ~(F.col("old_title").eqNullSafe(F.col("new_title")) & F.col("old_content").eqNullSafe(F.col("new_content")))
    kind = (F.when(F.col("_o").isNull(), F.lit("insert")).when(F.col("_n").isNull(), F.lit("delete"))
            .when(changed, F.lit("update")))
    return j.withColumn("change_type", kind).where(F.col("change_type").isNotNull()).select(
        "doc_uri", "change_type", "old_title", "new_title", "old_content", "new_content")


def _present(deleted: Column) -> Column:
    return F.coalesce(~deleted, F.lit(False))


def snapshot_history(kb: DataFrame, n: int | None = None) -> DataFrame:
    """Documents and inserted/deleted/updated counts for each of the last ``n`` versions.

    Changes at a version come from comparing each row with the same document's previous
    row; the document count is the running total of inserts minus deletes over versions.
    """
    rows = distinct_revisions(kb).select("doc_uri", "version", "title", "content", "is_deleted")
    w = Window.partitionBy("doc_uri").orderBy("version")
    prev = F.lag(F.struct("title", "content", "is_deleted")).over(w)
    r = rows.withColumn("_p", prev)
    old_in = _present(F.col("_p.is_deleted"))
    new_in = ~F.col("is_deleted")
    updated = old_in & new_in & ~(F.col("_p.title").eqNullSafe(F.col("title"))
                                  & F.col("_p.content").eqNullSafe(F.col("content")))
    per = r.groupBy("version").agg(
        F.count_if(new_in & ~old_in).alias("inserted"),
        F.count_if(old_in & ~new_in).alias("deleted"),
        F.count_if(updated).alias("updated"))
    running = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = per.select("version", F.sum(F.col("inserted") - F.col("deleted")).over(running).alias("documents"),
                      "inserted", "deleted", "updated")
    if n is not None:
        newest = Window.orderBy(F.col("version").desc())
        hist = hist.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= n).drop("_rank")
    return hist.select(F.col("version").cast("bigint").alias("version"), F.col("documents").cast("bigint"),
                       F.col("inserted").cast("bigint"), F.col("deleted").cast("bigint"),
                       F.col("updated").cast("bigint"))


def pack_pieces(pieces: Column, sep: str, size: int) -> Column:
    """Greedy packing of ordered pieces into chunks of at most ``size`` characters joined by ``sep``.

    A chunk takes the next piece while its length + len(sep) + the piece's length stays
    within ``size``; a piece longer than ``size`` becomes a chunk alone.
    """
    sep_len = len(sep)

    def step(acc: Column, p: Column) -> Column:
        last = F.element_at(acc, -1)
        fits = (F.size(acc) > 0) & (F.length(last) + F.lit(sep_len) + F.length(p) <= F.lit(size))
        return F.when(fits, F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(F.concat(last, F.lit(sep), p)))) \
            .otherwise(F.concat(acc, F.array(p)))

    return F.aggregate(pieces, F.array().cast("array<string>"), step)


def split_pieces(content: Column, sep: str) -> Column:
    """Pieces of ``content`` split on the literal ``sep``, white-space trimmed, empty pieces dropped."""
    parts = F.split(content, F.lit("\\Q" + sep + "\\E"), -1)
    trimmed = F.transform(parts, lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", ""))
    return F.filter(trimmed, lambda p: F.length(p) > 0)


def chunk_documents(docs: DataFrame, sep: str = "\n", size: int = 1000) -> DataFrame:
    """Split each document on ``sep`` and pack the pieces into chunks of at most ``size`` characters."""
    chunks = pack_pieces(split_pieces(F.col("content"), sep), sep, size)
    return docs.where(F.col("content").isNotNull()).select(
        "doc_uri", F.posexplode(chunks).alias("chunk_index", "chunk")).select(
        "doc_uri", F.col("chunk_index").cast("int").alias("chunk_index"), "chunk")
