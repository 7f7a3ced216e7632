"""Toxic segments against a recursive search, and toxic words that are only known by their beginnings."""

import numpy as np

from vellum.llm import toxicity


def best_then_rest(scores, low, high, least):
    """The best run of words, then the best ones before and after it."""
    runs = [(scores[i:j].sum(), i, j) for i in range(low, high) for j in range(i + 1, high + 1)]
    if not runs or max(runs)[0] < least:
        return []
    total, i, j = max(runs)
    return best_then_rest(scores, low, i, least) + [(i, j, total)] + best_then_rest(scores, j, high, least)


def test_all_segments_match_a_recursive_search():
    pick = np.random.RandomState(1)
    for _ in range(60):
        scores = pick.normal(-0.2, 1, pick.randint(0, 40))
        for least in (0.01, 1.0):
            found, want = toxicity.significant_segments(scores, least), best_then_rest(scores, 0, len(scores), least)
            assert [f[:2] for f in found] == [w[:2] for w in want] and np.allclose([f[2] for f in found], [w[2] for w in want])


def test_new_words_are_known_by_their_beginnings(spark):
    pick = np.random.RandomState(2)
    # Made-up words: toxic ones begin alike, but none occurs twice.
    word = lambda start="": start + "".join(pick.choice(list("abcdefghij"), 9))
    text = lambda toxic: " ".join([word() for _ in range(60)] + [word("vile") for _ in range(4 * toxic)] + [word() for _ in range(60)])
    train = spark.createDataFrame([(text(i % 5 == 0), int(i % 5 == 0)) for i in range(500)], "text string, toxic int")
    test = spark.createDataFrame([(i, text(i % 2)) for i in range(60)] + [(60, None), (61, ""), (62, "x " * 600_000)], "doc_id long, text string")
    rows = toxicity.score_toxicity(test, toxicity.fit_segments(train)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1 and r.doc_id < 60) for r in rows)
    assert all(r.passages[0].first_word >= 55 and r.passages[0].end_word <= 69 for r in rows if r.passages)
