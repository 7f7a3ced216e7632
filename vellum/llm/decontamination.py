"""Find benchmark items in documents, also where they were edited.

A document is contaminated by an item when a passage of it can be turned into the item by
changing at most a quarter of the item's words. Candidates are found by embedding: the CGK random
walk copies a word sequence into a longer one, repeating words by random bits of each word, so
that sequences a few edits apart agree in many places. Sampling a few places gives a hash key;
enough repetitions bring an equal key for nearly every true match. Windows of an item's length are
taken wherever a document shares three successive words with the item, which holds for every
match within the edit limit. Each window with an equal key is then aligned word by word.

Words are runs of letters and digits, with A-Z in lower case; other ASCII characters only separate
them. Items of fewer than eight words must stand in a document unchanged, and those of one or two words
must be all that it has. Null items and those without words match nothing, like documents without text.
Repeated documents and items are matched like any other. The benchmark is read in blocks of bounded
size, each compared with all documents. Without items or documents there are no matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from vellum.llm.words import Words, beside_texts, hash_words, mix, slices, windows

#: Items compared at once; bounds what is sent to every task.
BLOCK_ITEMS = 20_000
#: Independent random walks, keys drawn from each, and places sampled for a key.
WALKS, KEYS, PLACES = 4, 12, 2
#: The fewest words of an item that may be edited.
SHORTEST_EDITED = 8
_ANCHOR = 3


def edits_allowed(n_words: np.ndarray) -> np.ndarray:
    """A quarter of the item's words, and few enough to leave three successive words unchanged; none for short items."""
    return np.where(n_words < SHORTEST_EDITED, 0, np.minimum(n_words // 4, (n_words - _ANCHOR) // _ANCHOR))


def brief_texts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The texts of one or two words, and a hash of each."""
    found = []
    for width in range(1, _ANCHOR):
        hashes, first = windows(words, width)
        texts = np.flatnonzero(np.diff(words.first) == width)
        found.append((texts, mix(hashes[first[texts]] + np.uint64(width))))
    return np.concatenate([t for t, _ in found]), np.concatenate([h for _, h in found])


def embed(words: np.ndarray, start: np.ndarray, length: np.ndarray, seed: int) -> np.ndarray:
    """CGK embeddings of the windows ``words[start:start + length]``, all three times the longest one.

    Each step copies the current word and moves on if a random bit of step and word is set. Places
    beyond a window's end hold 0.
    """
    steps = 3 * int(length.max(initial=0))
    out = np.zeros((len(start), steps), np.uint64)
    at = np.zeros(len(start), np.int64)
    for step in range(steps):
        inside = at < length
        spot = start + at
        word = np.where(inside & (spot >= 0) & (spot < len(words)), words[np.clip(spot, 0, len(words) - 1)], np.uint64(0))
        out[:, step] = word
        at += (mix(word + np.uint64((seed << 20) + step + 1)) & np.uint64(1)).astype(np.int64)
    return out


def sampled_keys(words: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``WALKS * KEYS`` hash keys of each window, from places within three times its own length."""
    out = []
    rows = np.arange(len(start))
    for walk in range(WALKS):
        image = embed(words, start, length, walk)
        for key in range(KEYS):
            total = np.full(len(start), key + 1, np.uint64)
            for place in range(PLACES):
                share = np.random.RandomState(1000 * walk + 10 * key + place).random_sample()
                # The walk passes a window's end after about twice its length.
                total = mix(total + image[rows, (share * 1.8 * length).astype(np.int64)])
            out.append(total)
    return np.stack(out, axis=1) if len(start) else np.zeros((0, WALKS * KEYS), np.uint64)


def edit_distance(words: np.ndarray, low: np.ndarray, high: np.ndarray, items: np.ndarray, first: np.ndarray,
                  length: np.ndarray) -> np.ndarray:
    """Fewest word edits between ``items[first:first + length]`` and any part of ``words[low:high]``, per row."""
    wide = int((high - low).max(initial=0))
    spot = low[:, None] + np.arange(wide)
    real = spot < high[:, None]
    text = np.where(real, words[np.minimum(spot, len(words) - 1)], np.uint64(0))
    steps = np.arange(wide + 1)
    row = np.zeros((len(low), wide + 1), np.int64)
    best = np.zeros(len(low), np.int64)
    for i in range(int(length.max(initial=0))):
        item = items[np.minimum(first + i, len(items) - 1)]
        following = np.empty_like(row)
        following[:, 0] = i + 1
        following[:, 1:] = np.minimum(row[:, 1:] + 1, row[:, :-1] + ((text != item[:, None]) | ~real))
        row = np.minimum.accumulate(following - steps, axis=1) + steps
        done = length == i + 1
        best[done] = row[done].min(axis=1)
    return best


class Items:
    """A block of benchmark items, ready to be matched."""

    def __init__(self, ids: list, texts: pa.Array):
        found = hash_words(texts, lower=True, bare=True)
        self.ids, self.words, self.first, self.length = ids, found.hashes, found.first[:-1], np.diff(found.first)
        self.limit = edits_allowed(self.length)
        grams, at = windows(found, _ANCHOR)
        owner = np.repeat(np.arange(len(ids)), np.diff(at))
        place = np.arange(len(grams)) - at[owner]
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner, self.place = grams[order], owner[order], place[order]
        brief, hashes = brief_texts(found)
        order = np.argsort(hashes, kind="stable")
        self.brief, self.brief_hashes = brief[order], hashes[order]
        self.keys = sampled_keys(self.words, self.first, self.length)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(self.grams >> np.uint64(42)).astype(np.int64)] = True

    def find(self, texts: pa.Array) -> np.ndarray:
        """Matches as rows of text number, item number, first word and distance, the best one per text and item."""
        found = hash_words(texts, lower=True, bare=True)
        grams, at = windows(found, _ANCHOR)
        hits = np.flatnonzero(self.maybe[(grams >> np.uint64(42)).astype(np.int64)])
        low, high = np.searchsorted(self.grams, grams[hits]), np.searchsorted(self.grams, grams[hits], side="right")
        count = high - low
        each = np.repeat(np.arange(len(hits)), count)
        entry = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[each]
        text = np.searchsorted(at, hits[each], side="right") - 1
        item = self.owner[entry]
        start = hits[each] - at[text] + found.first[text] - self.place[entry]
        seen = np.unique(np.stack([text, item, start], axis=1), axis=0) if len(text) else np.zeros((0, 3), np.int64)
        text, hashes = brief_texts(found)
        low, high = (np.searchsorted(self.brief_hashes, hashes, side=side) for side in ("left", "right"))
        entry = np.arange((high - low).sum()) + np.repeat(high - np.cumsum(high - low), high - low)
        out = [np.stack([np.repeat(text, high - low), self.brief[entry], np.zeros_like(entry), np.zeros_like(entry)], axis=1).astype(np.int64)]
        for i in range(0, len(seen), 4096):
            text, item, start = seen[i: i + 4096].T
            # A window that would begin before its text starts with it.
            near = (sampled_keys(found.hashes, np.maximum(start, found.first[text]), self.length[item]) == self.keys[item]).any(axis=1)
            text, item, start = text[near], item[near], start[near]
            if not len(text):
                continue
            limit, length = self.limit[item], self.length[item]
            far = edit_distance(found.hashes, np.maximum(start - limit, found.first[text]),
                                np.minimum(start + length + limit, found.first[text + 1]), self.words, self.first[item], length)
            good = far <= limit
            out.append(np.stack([text, item, start - found.first[text], far], axis=1)[good])
        every = np.concatenate(out)
        every = every[np.lexsort((every[:, 2], every[:, 3], every[:, 1], every[:, 0]))]
        fresh = np.ones(len(every), bool)
        fresh[1:] = (every[1:, :2] != every[:-1, :2]).any(axis=1)
        return every[fresh]


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of about :data:`BLOCK_ITEMS` items."""
    items = benchmark.where("text is not null").select("item_id", "text")
    blocks = items.count() // BLOCK_ITEMS + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield Items([r["item_id"] for r in rows], pa.array([r["text"] for r in rows], pa.string()))


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, distance`` for each item found in each document."""
    schema = StructType([docs.schema["doc_id"], benchmark.schema["item_id"],
                         *(StructField(c, LongType()) for c in ("first_word", "n_words", "distance"))])

    def matcher(items: Items):
        def run(batches):
            for batch in slices(batches):
                text, item, start, far = items.find(batch.column("text")).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text)), pa.array([items.ids[k] for k in item], item_type),
                     pa.array(np.maximum(start, 0)), pa.array(items.length[item]), pa.array(far)], names=schema.names)
        return run

    item_type = to_arrow_type(schema["item_id"].dataType)
    found = None
    for items in _blocks(benchmark):
        part = docs.select("doc_id", "text").mapInArrow(matcher(items), schema)
        found = part if found is None else found.unionAll(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    def cleaner(items: Items):
        def run(batches):
            for batch in slices(beside_texts(batches)):
                keep = np.ones(batch.num_rows, bool)
                keep[items.find(batch.column("text"))[:, 0]] = False
                yield batch.select(["doc"]).filter(pa.array(keep))
        return run

    for items in _blocks(benchmark):
        packed = docs.select(F.struct("*").alias("doc"))
        docs = packed.mapInArrow(cleaner(items), StructType([packed.schema["doc"]])).select("doc.*")
    return docs
