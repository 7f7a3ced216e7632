"""Corpus operators against brute-force versions on small tables that hold odd rows."""

import itertools
import os
import re
from collections import defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from vellum.llm import decontamination, line_copies, mixing, near_copies, pseudonyms, quality, sharding, token_files, tool_calls, toxicity
from vellum.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, size string"


def sentence(seed, n=80):
    pick = np.random.RandomState(seed)
    return " ".join(f"w{i}" for i in pick.randint(0, 5000, n))


@pytest.fixture(scope="module")
def rows():
    base = sentence(1)
    near = base.split()
    near[40] = "other"
    return [(1, base, "en", "a", 1), (2, base, "en", "b", 1), (3, " ".join(near), "en", None, 1), (4, sentence(2), "en", "b", 1),
            (5, None, None, "a", None), (6, "", "en", "c", 0), (7, " \n\t", "en", "a", 1), (8, "two words", "en", "a", 1),
            (8, "Two  WORDS", "en", "a", 1), (None, sentence(3), "en", "b", 1), (4, sentence(2), "en", "b", 1),
            (9, " ".join(sentence(s) for s in range(10, 60)), "en", "c", 1), (10, "a b c\nx\na b c\n" * 20, "en", "c", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def test_near_copies_match_all_pairs(docs, rows):
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(group, 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    lowest = defaultdict(list)
    for r, g in zip(rows, group):
        lowest[g].append(r[0])
    expected = sorted((str(r[0]), len(s), str(min((i for i in lowest[g] if i is not None), default=None))) for r, s, g in zip(rows, sets, group))
    got = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in near_copies.jaccard_groups(docs).collect())
    assert got == expected
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert kept.where("text rlike '[a-z]'").count() == len({g for g, s in zip(group, sets) if s})


def test_crowded_routes_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 12)
    pick = np.random.RandomState(4)
    sets = [set(pick.choice(60, pick.randint(20, 50), replace=False).tolist()) for _ in range(100)]
    bits = np.zeros((100, near_copies.BITS), bool)
    for i, s in enumerate(sets):
        bits[i, list(s)] = True
    rows = spark.createDataFrame([(7, i, len(s), i // 2) for i, s in enumerate(sets)], "route long, node long, n_shingles long, component long")
    marks = spark.createDataFrame([(i, bytearray(np.packbits(b).tobytes())) for i, b in enumerate(bits)], "node long, bitmap binary")
    held = [r["count"] for r in near_copies._block_pairs(rows, 60).groupBy("route", "low", "high").count().collect()]
    assert max(held) <= 24 and len(held) > 9
    found = {(r.b, r.a) for r in near_copies._tree_pairs(rows, marks, 60).collect()}
    assert found == {(i, j) for i, j in itertools.combinations(range(100), 2)
                     if i // 2 != j // 2 and 100 * len(sets[i] & sets[j]) >= 60 * len(sets[i] | sets[j])}


def test_quality_measurements_and_policies(docs, rows):
    ledger = {(r.doc_id, r.n_words): r for r in quality.rule_ledger(docs).collect()}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = ledger[doc_id, len(words)]
        assert (row.word_chars, row.n_dup_lines, row.n_repeat_words) == (sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert bool(row.failed & 1) == (len(words) < 50)
    assert {r.doc_id for r in quality.keep_documents(docs).collect()} == {1, 2, 3, 4, None, 9}
    rules = {r.rule: r.failing for r in quality.ablation(quality.rule_ledger(docs), "base/1").collect()}
    assert rules["too_short"] == 5


def test_mix_reaches_capped_targets(docs, rows):
    plan = mixing.plan_copies(docs).collect()
    total = sum(len(WORD.findall(r[1] or "")) for r in rows)
    targets = {r.doc.source: (r.target, r.source_size) for r in plan}
    assert sum(t for t, _ in targets.values()) == pytest.approx(total)
    assert all(t <= 3 * s + 1e-6 for t, s in targets.values())
    assert all(0 <= r.copies <= 3 for r in plan)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)


def test_shards_are_balanced_and_gapless(docs, spark):
    slotted = sharding.to_slots(docs)
    sizes = sharding.slot_bytes(slotted)
    first = sharding.balance(sizes, 3)
    placed = sharding.place(slotted, sharding.write_map(spark, first, scratch_path(spark, "map"), 1)).collect()
    for shard in range(3):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len(placed) == docs.count()
    grown = sharding.rebalance(first, sizes, 4)
    assert all(grown[s] in (first[s], 3) or sizes.get(s) for s in first)
    assert sharding.rebalance(grown, sizes, 4) == grown


def test_token_files_round_trip(docs, rows, spark):
    from tokenizers import Tokenizer

    path, name = scratch_path(spark, "tokens"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, name, 2, path)
    keys = spark.read.parquet(f"{path}/documents").select("doc_id", "nth")
    found = token_files.read_documents(spark, path, keys).collect()
    encode = Tokenizer.from_file(name).encode
    expected = sorted((str(r[0]), tuple(encode(r[1] or "", add_special_tokens=False).ids + [2])) for r in rows)
    assert sorted((str(r.doc_id), tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == expected
    assert token_files.look_up(spark, path, spark.createDataFrame([(777, 0)], "doc_id long, nth long")).count() == 0


def test_pieces_are_cut_only_where_tokens_end():
    from tokenizers import Tokenizer

    name = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pick = np.random.RandomState(5)
    texts = ["".join(pick.choice(list("ab's é1,\n\t 　   "), 40)) for _ in range(300)]
    ids, at = token_files.PieceEncoder(name).encode(pa.array(texts))
    plain = [e.ids for e in Tokenizer.from_file(name).encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == plain


def test_new_pieces_reach_the_tokenizer_together():
    encoder = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain, encoder.tokenizer = encoder.tokenizer, mock.Mock(wraps=encoder.tokenizer)
    text = " ".join(f"word{i}" for i in range(1000))
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
    assert sum(len(call.args[0]) for call in encoder.tokenizer.encode_batch_fast.call_args_list) < 10


def test_edited_benchmark_items_are_found(spark, docs):
    items = {i: sentence(100 + i, 40).split() for i in range(30)}
    pick = np.random.RandomState(3)
    texts = []
    for i, words in items.items():
        edited = list(words)
        for at in pick.choice(40, 4, replace=False):
            edited[at] = "changed"
        texts.append((i, sentence(500 + i) + " " + " ".join(edited).upper() + "! " + sentence(700 + i), None, None, None, None, None))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(98, None), (99, "short")], "item_id long, text string")
    found = decontamination.contaminated_passages(spark.createDataFrame(texts, SCHEMA), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in items}
    assert all(r.distance <= 4 for r in found)
    assert decontamination.drop_contaminated(docs, benchmark).count() == docs.count()


def test_segments_match_all_ranges():
    scores = np.random.RandomState(1).normal(-0.3, 1, 60)
    best = max(scores[i:j].sum() for i in range(60) for j in range(i + 1, 61))
    assert max(s for *_, s in toxicity.significant_segments(scores, 0.5)) == pytest.approx(best)


def test_toxic_words_are_learned(spark, docs):
    train = [(sentence(i, 60) + (" vile rotten vile" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)] + [(None, 0), ("x", None)]
    model = toxicity.fit_segments(spark.createDataFrame(train, "text string, toxic int"))
    test = spark.createDataFrame([(i, sentence(900 + i) + (" rotten vile" if i % 2 else "")) for i in range(40)], "doc_id long, text string")
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in toxicity.score_toxicity(test, model).collect())
    assert toxicity.score_toxicity(docs, model).where("score between 0 and 1").count() == docs.count()


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up values.
    texts = ["card 4111 1111 1111 1111 on 2024-02-29", "4111111111111111 or 31.02.2024", "+1 (017) 555-7713 at 10.1.2.3", "Version 2.0", None, ""]
    out = [r.text for r in pseudonyms.pseudonymize(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", out[0])[0].replace(" ", "")
    digits = [int(c) for c in reversed(card)]
    assert sum(d if i % 2 == 0 else d * 2 // 10 + d * 2 % 10 for i, d in enumerate(digits)) % 10 == 0
    assert card != "4111111111111111" and out[1] == f"{card} or 31.02.2024"
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4} at (\d{1,3}\.){3}\d{1,3}", out[2]) and "555-7713" not in out[2]
    assert out[3:] == texts[3:]


def test_near_lines_keep_the_first(spark):
    line = sentence(5, 60)
    texts = [(1, f"{line}\nshort"), (2, f"new text here\n{line.upper()}\nshort"), (3, line + "s"), (4, None), (5, ""), (6, "\n \n")]
    out = {r.doc_id: r.dropped for r in line_copies.line_report(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert out == {1: [], 2: [1, 2], 3: [0], 4: [], 5: [], 6: []}


def test_tool_calls_are_linked_and_checked(spark):
    # Made-up chats.
    call = lambda i, name, text: {"call_id": i, "name": name, "arguments": text}
    rows = [(1, 0, "user", "hi", None, None), (1, 1, "assistant", None, [call("a", "f", '{"y": 2, "x": "1"}'), call("b", "f", "{}"), call(None, "g", "[")], None),
            (1, 2, "tool", "late", None, "b"), (1, 3, "tool", "ok", None, "a"), (1, 4, "tool", "lost", None, "z")]
    schema = "conv_id long, turn long, role string, text string, tool_calls array<struct<call_id:string,name:string,arguments:string>>, tool_call_id string"
    out = tool_calls.link_tool_calls(spark.createDataFrame(rows, schema), {"f": {"x": "STRING", "y": "BIGINT"}}).orderBy("turn", "place", "step").collect()
    lines = [(r.line, r.problems) for r in out if r.place >= 0]
    assert lines[0] == ('{"arguments":{"x":"1","y":2},"id":"a","name":"f","type":"tool_call"}', [])
    assert lines[1][0] == '{"content":"ok","id":"a","type":"tool_result"}'
    assert lines[2][1] == ["missing x", "missing y"] and lines[4][1] == ["no JSON", "no result"] and lines[5][1] == ["no call"]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_copies.drop_near_copies(none).count() == mixing.mix_sources(none).count() == quality.keep_documents(none).count() == 0
    assert line_copies.line_report(none).count() == pseudonyms.pseudonymize(none, "k").count() == sharding.to_slots(none).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_groups_of_near_lines_match_all_pairs(spark):
    pick = np.random.RandomState(9)
    texts, group = [], []
    for g, n in enumerate((8, 10, 14, 20, 30, 40)):
        base = sentence(50 + g, n).split()
        for _ in range(12):
            line = list(base)
            for at in pick.choice(n, max(1, n // 10), replace=False):
                line[at] = f"w{pick.randint(5000)}"
            texts.append(" ".join(line))
            group.append(g)
    order = pick.permutation(len(texts))
    lines = [texts[k] for k in order]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    dropped = {r.doc_id for r in line_copies.repeated_lines(docs).collect()}
    low = list(range(len(lines)))
    for i, j in itertools.combinations(range(len(lines)), 2):
        if group[order[i]] == group[order[j]] and 10 * edits(lines[i], lines[j]) <= max(len(lines[i]), len(lines[j])):
            low = [min(low[i], low[j]) if x in (low[i], low[j]) else x for x in low]
    assert dropped == {i for i, x in enumerate(low) if x != i} and len(dropped) > len(texts) // 2
