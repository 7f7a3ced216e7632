"""Quality rules kept in a bitmask ledger.

Every rule is measured and evaluated once per document. The ledger stores the measurements and
one bit per failed rule, so policies (named, versioned sets of rules) are applied later by one
bitwise test, and the effect of leaving a rule out is an aggregation over the bits.

Words are maximal runs of characters other than ASCII white space. A null or empty text has no
words and all measurements are 0; it fails the minimum length. Rows are measured on their own:
repeated rows get equal entries, and an empty table gives an empty ledger.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vellum.llm.words import beside_texts, hash_spans, hash_words, slices, windows

#: Measurements of a document, all counts.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_upper")

#: Rules in bit order, each the condition under which a document fails. New rules go to the end.
RULES: dict[str, str] = {
    "too_short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 25 * n_words",
    "marks": "2 * n_marks > n_words",
    "shouting": "2 * n_upper > word_chars",
}

#: Policies by name and version: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base/1": ("too_short", "repeated_words"),
    "web/1": tuple(RULES),
}


def _per_text(at: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many of the sorted positions ``at`` fall in each text."""
    return np.diff(np.searchsorted(at, first))


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that groups equal (owner, key) entries, earlier ones first, and where neighbours in it are equal."""
    order = np.lexsort((np.arange(len(keys)), keys, owner))
    same = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    return order, same


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """All :data:`MEASURES` of a batch of texts."""
    words = hash_words(texts)
    data, n = words.data, len(words.first) - 1
    n_words = np.diff(words.first)
    at = words.text_at
    starts_char = (data & 0xC0) != 0x80
    chars = np.concatenate([[0], np.cumsum(starts_char)])
    in_word = chars[words.end] - chars[words.start]
    sums = np.concatenate([[0], np.cumsum(in_word)])
    symbol = np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8))
    mark = np.isin(data, np.frombuffer(b"!?=~^_{}[]\\", np.uint8))
    upper = (data >= 65) & (data <= 90)

    # Lines: from a text's start or a line feed to the next one or the text's end.
    feeds = np.flatnonzero(data == 10)
    line_from = np.sort(np.concatenate([at[:-1], feeds + 1]))
    line_to = np.sort(np.concatenate([feeds, at[1:]]))
    full = np.searchsorted(words.start, line_to) > np.searchsorted(words.start, line_from)
    line_from, line_to = line_from[full], line_to[full]
    line_owner = np.searchsorted(at, line_from, side="right") - 1
    order, same = _repeats(hash_spans(data, line_from, line_to), line_owner)
    dup_lines = np.bincount(line_owner[order][1:][same], minlength=n)

    # Words covered by a window of three words that its text holds twice or more.
    triples, first = windows(words, 3)
    owner = np.repeat(np.arange(n), np.diff(first))
    order, same = _repeats(triples, owner)
    repeated = np.zeros(len(triples), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    hit = np.flatnonzero(repeated)
    place = hit - first[owner[hit]] + words.first[owner[hit]]
    covered = np.zeros(len(words.hashes) + 3, bool)
    for k in range(3):
        covered[place + k] = True
    return {
        "n_words": n_words,
        "word_chars": sums[words.first[1:]] - sums[words.first[:-1]],
        "n_symbols": _per_text(np.flatnonzero(symbol), at),
        "n_dup_lines": dup_lines,
        "n_repeat_words": _per_text(np.flatnonzero(covered[: len(words.hashes)]), words.first),
        "n_lines": np.bincount(line_owner, minlength=n),
        "n_marks": _per_text(np.flatnonzero(mark), at),
        "n_upper": _per_text(np.flatnonzero(upper), at),
    }


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = measure(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(found[m].astype(np.int64)) for m in MEASURES)],
                                         names=[batch.schema[0].name, *MEASURES])


def _with_measures(first: StructField) -> StructType:
    return StructType([first] + [StructField(m, LongType()) for m in MEASURES])


def failure_bits(rules: dict[str, str] = RULES) -> Column:
    """The rules that a measured document fails, rule ``i`` as bit ``i``."""
    bits = [F.when(F.expr(failed), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, failed in enumerate(rules.values())]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def rule_ledger(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``doc_id``, every measurement and ``failed`` (one bit per rule) of each document."""
    return docs.select("doc_id", "text").mapInArrow(_measured, _with_measures(docs.schema["doc_id"])).withColumn("failed", failure_bits(rules))


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` rejects for."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(failed: Column, policy: str) -> Column:
    """Whether the failure bits hold none of the policy's rules."""
    return failed.bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only this rule rejects."""
    mask, names = policy_mask(policy), list(RULES)
    sums = []
    for rule in POLICIES[policy]:
        bit = 1 << names.index(rule)
        hit = F.col("failed").bitwiseAND(F.lit(mask))
        sums += [F.struct(F.lit(rule).alias("rule"), F.count_if(hit.bitwiseAND(F.lit(bit)) != 0).alias("failing"),
                          F.count_if(hit == bit).alias("only_this_rule"))]
    return ledger.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))


def keep_documents(docs: DataFrame, policy: str = "web/1") -> DataFrame:
    """The documents that pass ``policy``, with all their columns.

    The texts are measured beside the rows, not joined back to them, so repeated or null ids
    cannot mix up two documents.
    """
    packed = docs.select(F.struct("*").alias("doc"))
    measured = packed.mapInArrow(lambda batches: _measured(beside_texts(batches)), _with_measures(packed.schema["doc"]))
    return measured.where(passes(failure_bits(), policy)).select("doc.*")
