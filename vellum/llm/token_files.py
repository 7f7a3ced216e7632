"""Token-id files with a minimal perfect hash index.

Documents are encoded in ascending id order into shards. A shard is one file of raw token ids,
little-endian, 2 bytes each for vocabularies of up to 65,536 ids and 4 bytes beyond. A table
lists each document's shard and position. The index maps ``(doc_id, nth)`` to that position in
constant time: keys are hashed into small blocks, and each block holds a minimal perfect hash
(levels of bitmaps, each for the keys that collided in the one before) over an array of
fingerprints and positions, so no keys are stored and unknown keys are recognised.

``nth`` counts the documents of a repeated id from 0, in file order. A null text is encoded like
an empty one: only the end id. A null id is a key of its own and comes first. Every other column
of the input is left out. An empty table gives an index without keys.

A file is named by the task attempt that wrote it, and the document table lists only files of
attempts that succeeded, so a lost executor or a second attempt leaves no wrong entry.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from vellum.llm.words import hash_spans, mix, slices, text_bytes

#: Keys per block of the index.
BLOCK_KEYS = 50_000
_SLOTS, _KEPT_IDS = 1 << 22, 1 << 23
#: New pieces that the tokenizer gets as one text.
_JOINED = 500
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True


class PieceEncoder:
    """Encodes texts with a tokenizer file, calling the tokenizer once per new piece.

    Byte-level tokenizers never merge across a single space between two other characters, so a text
    may be cut before such spaces and the ids of the pieces joined. Pieces repeat a lot; their
    ids are kept in a table of fixed size, where a new piece replaces an older one of the same slot.
    """

    def __init__(self, path: str):
        # Spark runs one task per core; more threads in a task would only add memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.wide = self.tokenizer.get_vocab_size(with_added_tokens=True) > 1 << 16
        self.dtype = np.dtype("<u4" if self.wide else "<u2")
        # Byte-level tokens have a character for each byte; added tokens are plain text.
        added = {i: len(token.content.encode()) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        sizes = {i: len(token) for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items()} | added
        self.token_bytes = np.zeros(max(sizes, default=0) + 1, np.int64)
        self.token_bytes[list(sizes)] = list(sizes.values())
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(_SLOTS, np.uint64)
        self.where = np.zeros(_SLOTS, np.int32)
        self.length = np.zeros(_SLOTS, np.uint16)
        self.ids = np.zeros(_KEPT_IDS, self.dtype)
        self.used = 0

    @staticmethod
    def _cuts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Starts of all pieces: texts' starts, and spaces between characters that are no white space."""
        white = _WHITE[data]
        lead = np.flatnonzero(np.isin(data[:-2], (0xE1, 0xE2, 0xE3))) if len(data) > 2 else np.empty(0, np.int64)
        code = (data[lead].astype(np.int64) << 16) | (data[lead + 1].astype(np.int64) << 8) | data[lead + 2]
        # UTF-8 of the white space beyond ASCII: U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
        wide = lead[np.isin(code, [0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080])]
        white[wide] = white[wide + 2] = True
        # U+0085 and U+00A0.
        two = np.flatnonzero(data[:-1] == 0xC2)
        two = two[np.isin(data[two + 1], (0x85, 0xA0))]
        white[two] = white[two + 1] = True
        cut = data == 32
        cut[1:] &= ~white[:-1]
        cut[:-1] &= ~white[1:]
        cut[-1:] = False
        inner = at[(at > 0) & (at < len(data))]
        cut[inner - 1] = False
        cut[at[at < len(data)]] = True
        return np.flatnonzero(cut)

    def _encode_pieces(self, raw: bytes, start: np.ndarray, end: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the pieces ``raw[start:end]`` in one array, and how many each piece has.

        Inner pieces are joined to long texts, which takes the tokenizer far less time than each on its own; the
        bytes that every token stands for tell where a piece ends.
        """
        order = np.argsort(~edge, kind="stable")
        size = (end - start)[order]
        pieces = [raw[i:j] for i, j in zip(start[order].tolist(), end[order].tolist())]
        alone = int(edge.sum())
        joined = [b"".join(pieces[i:i + _JOINED]) for i in range(alone, len(pieces), _JOINED)]
        ids, counts = self._ids([*pieces[:alone], *joined])
        ends = np.cumsum(self.token_bytes[ids])
        last = np.searchsorted(ends, np.cumsum(size))
        if len(ids) and ends[-1] == size.sum() and (ends[np.minimum(last, len(ends) - 1)] == np.cumsum(size)).all():
            counts = np.diff(last + 1, prepend=0)
        else:
            # The tokenizer changes texts or knows tokens across pieces.
            ids, counts = self._ids(pieces)
        # Back into the order of the pieces.
        sizes = np.empty_like(counts)
        sizes[order] = counts
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(counts) - counts
        return ids[np.arange(len(ids)) + np.repeat(place - np.cumsum(sizes) + sizes, sizes)], sizes

    def _ids(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast([t.decode("utf-8") for t in texts], add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), self.dtype, int(counts.sum())), counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the n + 1 offsets between texts."""
        data, at = text_bytes(texts)
        if not len(data):
            return np.empty(0, self.dtype), np.zeros(len(at), np.int64)
        start = self._cuts(data, at)
        end = np.append(start[1:], len(data))
        keys = hash_spans(data, start, end) | np.uint64(1)
        slot = (keys >> np.uint64(20)).astype(np.int64) % _SLOTS
        where, length = self.where[slot].astype(np.int64), self.length[slot].astype(np.int64)
        missing = np.flatnonzero(self.keys[slot] != keys)
        ids = self.ids
        if len(missing):
            new, first, again = np.unique(keys[missing], return_index=True, return_inverse=True)
            # Pieces inside a text begin with a single space; those at its edges may not be joined to others.
            edge = np.isin(start, at) | np.isin(end, at)
            extra, sizes = self._encode_pieces(data.tobytes(), start[missing[first]], end[missing[first]], edge[missing[first]])
            begins = self.used + np.cumsum(sizes) - sizes
            where[missing], length[missing] = begins[again], sizes[again]
            if self.used + len(extra) > len(ids):
                # Full: this batch is put together from a longer copy, and the table starts anew.
                ids = np.concatenate([ids[: self.used], extra])
                self._clear()
            else:
                ids[self.used: self.used + len(extra)] = extra
                self.used += len(extra)
                short = sizes < 1 << 16
                slot = (new[short] >> np.uint64(20)).astype(np.int64) % _SLOTS
                self.keys[slot], self.where[slot], self.length[slot] = new[short], begins[short], sizes[short]
        ends = np.cumsum(length)
        out = ids[np.arange(ends[-1]) + np.repeat(where - ends + length, length)]
        return out, np.concatenate([[0], ends])[np.searchsorted(start, at)]


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    """One encoder per worker process, so its table of pieces serves all its tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode ``docs`` into the new folder ``path``: token files, the document table and the index.

    ``tokenizer`` is the path of a byte-level tokenizer file that every executor can read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        shard = TaskContext.get().partitionId()
        name = f"ids-{shard:06d}-{uuid.uuid4().hex}.bin"
        fs, folder = _open(f"{path}/ids")
        fs.create_dir(folder, recursive=True)
        offset, before, nth = 0, object(), -1
        with fs.open_output_stream(f"{folder}/{name}") as out:
            for batch in slices(batches, size=1 << 18):
                ids, at = encoder.encode(batch.column("text"))
                # The end id goes behind each document's own ids.
                out.write(np.insert(ids, at[1:], end_id).astype(encoder.dtype).tobytes())
                size = np.diff(at) + 1
                copies = []
                for doc_id in batch.column("doc_id").to_pylist():
                    nth = nth + 1 if doc_id == before else 0
                    before = doc_id
                    copies.append(nth)
                starts = offset + np.cumsum(size) - size
                offset += int(size.sum())
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(copies, pa.int64()), pa.array([shard] * n, pa.int32()), pa.array([name] * n),
                     pa.array(starts), pa.array(size), pa.array([encoder.dtype.itemsize] * n, pa.int32())],
                    names=["doc_id", "nth", "shard", "file", "offset", "n_tokens", "width"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, nth long, shard int, file string, offset long, n_tokens long, width int"
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(run, schema).write.parquet(f"{path}/documents")
    build_index(docs.sparkSession.read.parquet(f"{path}/documents")).write.parquet(f"{path}/index")


def _key_hash(doc_id: np.ndarray, nth: np.ndarray, level: int) -> np.ndarray:
    salt = np.uint64(0xD6E8FEB86659FD93 * (level + 1) % (1 << 64))
    return mix(mix(doc_id.view(np.uint64) ^ salt) + nth.view(np.uint64))


def _key_columns(table: DataFrame) -> DataFrame:
    """Null ids get negative copy numbers, which no other key has."""
    return (table.withColumn("key_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(0)))
            .withColumn("key_nth", F.when(F.col("doc_id").isNull(), -1 - F.col("nth")).otherwise(F.col("nth"))))


class PerfectHash:
    """A minimal perfect hash over distinct ``(doc_id, nth)`` keys."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.rank = np.cumsum(bits) - 1

    @classmethod
    def build(cls, doc_id: np.ndarray, nth: np.ndarray) -> PerfectHash:
        sizes, bits = [], []
        while len(doc_id):
            size = len(doc_id) * 2 + 1
            spot = (_key_hash(doc_id, nth, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(spot, minlength=size) == 1
            sizes.append(size)
            bits.append(alone)
            left = ~alone[spot]
            doc_id, nth = doc_id[left], nth[left]
        return cls(np.array(sizes, np.int64), np.concatenate(bits) if bits else np.zeros(0, bool))

    def find(self, doc_id: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """The number of each key, from 0 without gaps; -1 where no level has the key."""
        out = np.full(len(doc_id), -1, np.int64)
        base = 0
        for level, size in enumerate(self.sizes):
            todo = np.flatnonzero(out < 0)
            spot = base + (_key_hash(doc_id[todo], nth[todo], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[spot]
            out[todo[hit]] = self.rank[spot[hit]]
            base += int(size)
        return out


_ENTRY = np.dtype([("print", "<u4"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8")])
_PRINT_LEVEL = 1 << 20


def build_index(documents: DataFrame) -> DataFrame:
    """One row per block of keys: ``block, blocks, sizes, bits, entries``."""
    blocks = documents.count() // BLOCK_KEYS + 1

    def run(key, table):
        doc_id, nth = table["key_id"].to_numpy(), table["key_nth"].to_numpy()
        hashed = PerfectHash.build(doc_id, nth)
        entries = np.zeros(len(doc_id), _ENTRY)
        at = hashed.find(doc_id, nth)
        entries["print"][at] = _key_hash(doc_id, nth, _PRINT_LEVEL).astype(np.uint32)
        for column in ("shard", "offset", "n_tokens"):
            entries[column][at] = table[column].to_numpy()
        return pa.table({"block": [key[0].as_py()], "blocks": pa.array([blocks], pa.int64()), "sizes": pa.array([hashed.sizes.tolist()], pa.list_(pa.int64())),
                         "bits": [np.packbits(hashed.bits).tobytes()], "entries": [entries.tobytes()]})

    keys = _key_columns(documents).withColumn("block", F.pmod(F.xxhash64("key_id", "key_nth"), F.lit(blocks)))
    return (keys.select("block", "key_id", "key_nth", "shard", "offset", "n_tokens").groupBy("block")
            .applyInArrow(run, "block long, blocks long, sizes array<long>, bits binary, entries binary"))


def look_up(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """Positions of ``keys(doc_id, nth)`` through the index: ``doc_id, nth, shard, offset, n_tokens``.

    Unknown keys have no row.
    """
    index = spark.read.parquet(f"{path}/index")
    first = index.select("blocks").first()
    blocks = first["blocks"] if first else 1

    def run(key, wanted, found):
        empty = wanted.slice(0, 0) if not found.num_rows else wanted
        doc_id, nth = empty["key_id"].to_numpy(), empty["key_nth"].to_numpy()
        entries = np.zeros(0, _ENTRY)
        at = np.empty(0, np.int64)
        if len(doc_id):
            block = found.to_pylist()[0]
            sizes = np.array(block["sizes"], np.int64)
            hashed = PerfectHash(sizes, np.unpackbits(np.frombuffer(block["bits"], np.uint8), count=int(sizes.sum())).astype(bool))
            entries = np.frombuffer(block["entries"], _ENTRY)
            at = hashed.find(doc_id, nth)
            known = at >= 0
            known[known] = entries["print"][at[known]] == _key_hash(doc_id[known], nth[known], _PRINT_LEVEL).astype(np.uint32)
            empty, at = empty.filter(pa.array(known)), at[known]
        return pa.table({"doc_id": empty["doc_id"], "nth": empty["nth"], **{c: entries[c][at] for c in ("shard", "offset", "n_tokens")}})

    kind = keys.schema["doc_id"].dataType.simpleString()
    wanted = _key_columns(keys.select("doc_id", "nth")).withColumn("block", F.pmod(F.xxhash64("key_id", "key_nth"), F.lit(blocks)))
    return wanted.groupBy("block").cogroup(index.groupBy("block")).applyInArrow(
        run, f"doc_id {kind}, nth long, shard int, offset long, n_tokens long")


def read_documents(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """Token ids of ``keys(doc_id, nth)``: ``doc_id, nth, start, n_tokens, ids``.

    ``ids`` holds little-endian unsigned 32-bit integers; ``start`` counts the ids of all documents
    before this one. A task reads its part of a shard in file order.
    """
    shards = (spark.read.parquet(f"{path}/documents").groupBy("shard")
              .agg(F.first("file").alias("file"), F.first("width").alias("width"), F.sum("n_tokens").alias("total")))
    # One row per shard, so one task can add them up.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.withColumn("base", F.coalesce(F.sum("total").over(before), F.lit(0))).drop("total")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = _open(f"{path}/ids")
        name, file = None, None
        for whole in batches:
            for i in range(0, whole.num_rows, 1024):
                batch = whole.slice(i, 1024)
                ids = []
                for this, width, offset, n in zip(*(batch.column(c).to_pylist() for c in ("file", "width", "offset", "n_tokens"))):
                    if this != name:
                        if file is not None:
                            file.close()
                        name, file = this, fs.open_input_file(f"{folder}/{this}")
                    raw = file.read_at(n * width, offset * width)
                    ids.append(np.frombuffer(raw, f"<u{width}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "nth", "start", "n_tokens")), pa.array(ids, pa.binary())],
                                                 names=["doc_id", "nth", "start", "n_tokens", "ids"])
        if file is not None:
            file.close()

    kind = keys.schema["doc_id"].dataType.simpleString()
    placed = (look_up(spark, path, keys).join(F.broadcast(shards), "shard").withColumn("start", F.col("base") + F.col("offset"))
              .repartitionByRange("start").sortWithinPartitions("start"))
    return (placed.select("doc_id", "nth", "start", "n_tokens", "file", "width", "offset")
            .mapInArrow(run, f"doc_id {kind}, nth long, start long, n_tokens long, ids binary"))
