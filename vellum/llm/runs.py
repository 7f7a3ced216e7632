"""Streams over sorted rows: a run of equal keys is read row by row, never gathered."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

#: Bytes of rows in a record batch.
BATCH_BYTES = 4 << 20


def arrow_schema(schema: StructType) -> pa.Schema:
    """The Arrow schema of a Spark schema."""
    return pa.schema([(f.name, to_arrow_type(f.dataType)) for f in schema])


class RowWriter:
    """Collects rows and hands them out as record batches of about :data:`BATCH_BYTES`."""

    def __init__(self, schema: pa.Schema):
        self.schema, self.rows, self.size = schema, [], 0

    def add(self, *row: object, size: int = 100) -> Iterator[pa.RecordBatch]:
        self.rows.append(row)
        self.size += size
        if self.size >= BATCH_BYTES:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*self.rows), self.schema)], schema=self.schema)
        self.rows, self.size = [], 0


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[Iterator[tuple]]:
    """The rows of each run that is equal in the first ``keys`` columns, one run after the other."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return (run for _, run in groupby(rows, key=lambda row: row[:keys]))


def digest_runs(ordered: DataFrame, separator: str = "") -> DataFrame:
    """SHA-256 (lower-case hex) of the joined texts of each run.

    The last column of ``ordered`` has the texts. The others are the keys of a run, whose rows must be
    together and in order within a partition.
    """
    schema = StructType([*ordered.schema[:-1], StructField("sha256", StringType())])
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowWriter(arrow)
        for rows in runs(batches, len(arrow) - 1):
            digest = None
            for *key, text in rows:
                if digest:
                    digest.update(separator.encode())
                digest = digest or sha256()
                digest.update(text.encode())
            yield from out.add(*key, digest.hexdigest())
        yield from out.flush()

    return ordered.mapInArrow(run, schema)
