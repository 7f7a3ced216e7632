"""Word and shingle hashes of whole Arrow batches of texts, computed with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Words are hashed straight from the UTF-8 bytes of the batch, all texts at
once, so no Python object is made per word. Equal words have equal 64-bit hashes in every
batch, task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed at once. Their tables and sums take many times as much memory in every task.
_BLOCK = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(int(_BASE), _BLOCK + 1)
_DOWN = _powers(pow(int(_BASE), -1, 1 << 64), _BLOCK + 1)
_BYTE_CODE = np.random.RandomState(7).randint(1, 1 << 62, 256, dtype=np.int64).astype(np.uint64)
_LOWER_CODE = _BYTE_CODE.copy()
_LOWER_CODE[65:91] = _BYTE_CODE[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: ASCII characters other than letters and digits.
_IS_SIGN = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches where the texts of ``column`` pass another ``size`` bytes.

    That bounds the arrays made from a slice, unless a single text is longer.
    """
    for batch in batches:
        if batch.num_rows:
            length = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
            part = np.cumsum(length, dtype=np.int64) // size
            cut = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
            for low, high in zip(cut[:-1], cut[1:]):
                yield batch.slice(low, high - low)
        pa.default_memory_pool().release_unused()


def beside_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to batches of whole documents ``doc`` a column ``text`` that shares the memory of theirs."""
    for batch in batches:
        doc = batch.column("doc")
        yield pa.RecordBatch.from_arrays([doc, doc.field("text")], names=["doc", "text"])


class Words(NamedTuple):
    """Words of a batch: ``hashes[first[i]:first[i + 1]]`` belong to text ``i``.

    ``start`` and ``end`` are byte positions of the words within ``data``, and
    ``data[text_at[i]:text_at[i + 1]]`` is text ``i``.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    text_at: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array and the n + 1 offsets between them; null is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[at[0]: at[-1]], at - at[0]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, code: np.ndarray = _BYTE_CODE) -> np.ndarray:
    """Hashes of the byte ranges ``data[start:end]``, which are in order and do not overlap.

    Prefix sums of byte codes times powers give any range's hash by one difference; blocks bound
    the tables of powers. A range longer than a block is hashed block by block.
    """
    hashes = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        base = int(start[i])
        j = int(np.searchsorted(end, base + _BLOCK, side="right"))
        if j <= i:
            total = np.zeros(1, np.uint64)
            for p in range(base, int(end[i]), _BLOCK):
                part = code[data[p: min(p + _BLOCK, int(end[i]))]]
                total = mix(total) + (part * _UP[: len(part)]).sum(dtype=np.uint64)
            hashes[i] = total[0]
            i += 1
            continue
        part = code[data[base: int(end[j - 1])]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _UP[: len(part)], out=sums[1:])
        s, e = start[i:j] - base, end[i:j] - base
        hashes[i:j] = (sums[e] - sums[s]) * _DOWN[s]
        i = j
    return mix(hashes)


def hash_words(texts: pa.Array, lower: bool = False, bare: bool = False) -> Words:
    """Hash every word of every text; ``lower`` folds A-Z to a-z first.

    With ``bare``, ASCII punctuation and symbols separate words like white space does.
    """
    data, at = text_bytes(texts)
    word = ~(_IS_SIGN if bare else _IS_SPACE)[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    # Words also begin and end with their text.
    edges = at[at < len(data)]
    begins[edges] = word[edges]
    edges = at[at > 0] - 1
    ends[edges] = word[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = hash_spans(data, start, end, _LOWER_CODE if lower else _BYTE_CODE)
    return Words(hashes, np.searchsorted(start, at), start, end, data, at)


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside one text, and the n + 1 offsets between texts.

    Window ``i`` of a text starts at its word ``i``. Texts with fewer words have none.
    """
    count = np.maximum(np.diff(words.first) - width + 1, 0)
    first = np.concatenate([[0], np.cumsum(count)])
    if not first[-1]:
        return np.empty(0, np.uint64), first
    n = len(words.hashes) - width + 1
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = mix(total + words.hashes[k: k + n] + np.uint64(k + 1))
    pick = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], count)
    return total[pick], first


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each lower-cased text, and the n + 1 offsets between texts.

    A text with words, but fewer than ``width``, has its whole word sequence as one shingle; a
    text without words has none.
    """
    words = hash_words(texts, lower=True)
    found, first = windows(words, width)
    n_words = np.diff(words.first)
    short = np.flatnonzero((n_words > 0) & (n_words < width))
    whole = np.zeros(len(short), np.uint64)
    for k in range(width - 1):
        has = n_words[short] > k
        whole[has] = mix(whole[has] + words.hashes[words.first[short[has]] + k] + np.uint64(k + 1))
    owner = np.concatenate([np.repeat(np.arange(len(n_words)), np.diff(first)), short])
    value = np.concatenate([found, mix(whole + np.uint64(width))])
    out, sizes = [], np.zeros(len(n_words) + 1, np.int64)
    if len(short):
        order = np.argsort(owner, kind="stable")
        owner, value = owner[order], value[order]
    at = np.searchsorted(owner, np.arange(len(n_words) + 1))
    for i in range(len(n_words)):
        one = np.unique(value[at[i]: at[i + 1]])
        out.append(one)
        sizes[i + 1] = len(one)
    return (np.concatenate(out) if out else np.empty(0, np.uint64)), np.cumsum(sizes)
