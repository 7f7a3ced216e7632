"""Fill-in-the-middle training texts, assembled from pieces by a secondary sort.

A text is cut between its units (a word with the white space before it, or white space at the end)
into prefix, middle and suffix. The parts leave their task as pieces of up to :data:`UNITS` units,
each with its place in the new text. One shuffle brings a document's pieces together and sorts them
by that place; whatever follows reads them as a stream, so no task holds a whole new text unless it
is asked for. Putting the original back needs no further shuffle: the pieces are already together
and are only sorted anew, by the part that the signs in the new text say they belong to.

A document's form and cuts depend on its id and the seed alone. Null texts are empty, and empty
texts, like those that hold a sign themselves, stay plain. Rows that repeat an id, or are equal
throughout, stay separate documents; a null id counts as an empty one. An empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from vellum.llm.runs import BATCH_BYTES, RowWriter, arrow_schema, runs
from vellum.llm.words import _IS_SPACE, slices

#: Signs before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The order of the parts in each form; a plain text is all prefix and has no signs.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Most units in a piece.
UNITS = 1024
#: The part of the original text that follows each sign.
_PART = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
_LAST = 1 << 62


def unit_ends(text: bytes) -> np.ndarray:
    """Byte positions in UTF-8 ``text`` where its units end."""
    if not text:
        return np.empty(0, np.int64)
    word = ~_IS_SPACE[np.frombuffer(text, np.uint8)]
    return np.append(np.flatnonzero(word[:-1] & ~word[1:]) + 1, len(text))


def plan_cuts(doc_id: object, text: bytes, n: int, seed: int, share: int, spm_share: int) -> tuple[str, int, int]:
    """Form of a text of ``n`` units, and the numbers of units before its middle and before its suffix.

    ``share`` percent of the texts are rearranged, ``spm_share`` percent of those with the suffix first.
    """
    digits = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, change, order = (int(digits[i: i + 8], 16) for i in range(0, 32, 8))
    if not text or change % 100 >= share or any(sign in text for sign in _PART):
        return "plain", n, n
    return "spm" if order % 100 < spm_share else "psm", *sorted((a % (n + 1), b % (n + 1)))


def _schema(names: str, docs: DataFrame) -> StructType:
    """The schema of the columns ``names``; ``doc_id`` is as in ``docs``."""
    text = StringType()
    kinds = {"doc_id": docs.schema["doc_id"].dataType, "piece": BinaryType(), "form": text, "text": text, "output_sha256": text, "restored_sha256": text}
    return StructType([StructField(n, kinds.get(n, LongType())) for n in names.split()])


_FACTS = "spread row doc_id n form prefix_chars middle_chars"


def assemble_pieces(docs: DataFrame, seed: int = 42, share: int = 50, spm_share: int = 80) -> DataFrame:
    """The new texts of ``docs(doc_id, text)`` as pieces, each document's together and in order.

    Columns: ``spread, row`` (equal within a document), ``doc_id``, ``n`` (units), ``form``,
    ``prefix_chars``, ``middle_chars`` (null if plain), ``at`` and ``piece`` (UTF-8).
    """
    schema = _schema(f"{_FACTS} at piece", docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowWriter(arrow_schema(schema))
        for batch in slices(batches, size=BATCH_BYTES):
            for spread, row, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("spread", "row", "doc_id", "text"))):
                text = (text or "").encode()
                ends = unit_ends(text)
                n = len(ends)
                form, first, second = plan_cuts(doc_id, text, n, seed, share, spm_share)
                starts = np.append(0, ends)
                facts = (spread, row, doc_id, n, form, *((None, None) if form == "plain" else (
                    len(text[: starts[first]].decode()), len(text[starts[first]: starts[second]].decode()))))
                order = FORMS.get(form, (PREFIX,))
                for sign, low, high in ((PREFIX, 0, first), (MIDDLE, first, second), (SUFFIX, second, n)):
                    if sign in order:
                        at = order.index(sign) << 32
                        # A plain text has an empty piece in the place of its sign, so that no document is lost.
                        yield from out.add(*facts, at, b"" if form == "plain" else sign)
                        for k in range(low, high, UNITS):
                            piece = text[starts[k]: starts[min(k + UNITS, high)]]
                            at += 1
                            yield from out.add(*facts, at, piece, size=100 + len(piece))
        yield from out.flush()

    keyed = docs.select(F.xxhash64("doc_id", "text").alias("spread"), F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return keyed.mapInArrow(run, schema).repartition("spread").sortWithinPartitions("spread", "row", "at")


def new_texts(assembled: DataFrame) -> DataFrame:
    """``doc_id, form, text`` of each document of :func:`assemble_pieces`, for training."""
    schema = _schema("doc_id form text", assembled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowWriter(arrow_schema(schema))
        for rows in runs(batches, keys=2):
            rows = list(rows)
            text = b"".join(row[-1] for row in rows).decode()
            yield from out.add(rows[0][2], rows[0][4], text, size=len(text))
        yield from out.flush()

    return assembled.mapInArrow(run, schema)


def restore_pieces(assembled: DataFrame) -> DataFrame:
    """The pieces of :func:`assemble_pieces` put back into the order of the original texts.

    Only the signs in the new text say where a piece belongs. Each document ends with a row without
    a piece that holds the digest of its new text in ``output_sha256``.
    """
    schema = _schema(f"{_FACTS} at piece output_sha256", assembled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowWriter(arrow_schema(schema))
        for rows in runs(batches, keys=2):
            digest, at = sha256(), 0
            for *facts, _, piece in rows:
                digest.update(piece)
                if piece in _PART and facts[4] != "plain":
                    at = _PART[piece] << 32
                elif piece:
                    at += 1
                    yield from out.add(*facts, at, piece, None, size=100 + len(piece))
            yield from out.add(*facts, _LAST, None, digest.hexdigest())
        yield from out.flush()

    return assembled.mapInArrow(run, schema).sortWithinPartitions("spread", "row", "at")


def digest_round_trip(restored: DataFrame) -> DataFrame:
    """Digests of each document's new text and of the original put back, with its cuts."""
    schema = _schema("doc_id n form prefix_chars middle_chars output_sha256 restored_sha256", restored)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowWriter(arrow_schema(schema))
        for rows in runs(batches, keys=2):
            digest = sha256()
            for *facts, _, piece, output in rows:
                digest.update(piece or b"")
            yield from out.add(*facts[2:], output, digest.hexdigest())
        yield from out.flush()

    return restored.mapInArrow(run, schema)
