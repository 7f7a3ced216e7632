"""Row selection helpers: exact-copy removal and first/latest version picks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def _has_map(t: DataType) -> bool:
    if isinstance(t, MapType):
        return True
    if isinstance(t, ArrayType):
        return _has_map(t.elementType)
    if isinstance(t, StructType):
        return any(_has_map(f.dataType) for f in t.fields)
    return False


def once_per(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key, for tables where rows equal in the key are exact copies.

    Since copies are equal in every column, a ``distinct`` over the row is exact: it is a
    hash aggregate with map-side combine. Keeping the first row per key instead
    (``dropDuplicates``) needs a sort-based aggregate whenever a column is a string, so it
    is used only when a map column rules out grouping on the whole row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if any(_has_map(f.dataType) for f in df.schema.fields):
        return df.dropDuplicates(keys)
    return df.distinct()


def pick_per(df: DataFrame, keys: list[str], by: list[str], latest: bool = True) -> DataFrame:
    """The row with the largest (``latest``) or smallest ``by`` tuple per key group.

    Written as ``max_by``/``min_by`` over a struct of the row: a partial aggregate, so a
    hot key is combined on the map side instead of being sorted in one task.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    order = F.struct(*[F.col(c) for c in by])
    pick = F.max_by(row, order) if latest else F.min_by(row, order)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def top_n(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (a bounded report such as the five slowest requests).

    Spark plans an ordered limit as a per-partition top-n followed by one merge of at most
    n rows per partition, so no task sorts the whole table.
    """
    return df.orderBy(*order).limit(n)
