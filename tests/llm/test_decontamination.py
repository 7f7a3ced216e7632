"""Short benchmark items, a long text and the corpus pipeline."""

import re

import corpus_pipeline
from vellum.llm import decontamination


def test_short_items_match_unchanged(spark):
    items = {1: "Paris", 2: "new york", 3: "who are you", 4: "one two three four five six seven", 5: "", 6: None, 7: "--", 8: "New York!"}
    texts = ["paris", "Paris is big", "NEW-YORK", "new york city", "so, who are you?", "who were you", "zero one two three four five six seven eight",
             "one two three four five seven", "york new", None, "", "...", "x " * 600_000 + "who are you"]
    words = lambda text: re.findall("[a-z]+", (text or "").lower())
    want = set()
    for i, text in enumerate(texts):
        for item_id, item in items.items():
            own, n = words(text), len(words(item))
            places = [k for k in range(len(own) - n + 1) if own[k: k + n] == words(item)] if n else []
            if places and (n > 2 or len(own) == n):
                want.add((i, item_id, places[0], n, 0))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert {tuple(r) for r in decontamination.contaminated_passages(docs, benchmark).collect()} == want
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == set(range(len(texts))) - {w[0] for w in want}
    assert decontamination.contaminated_passages(docs.limit(0), benchmark).count() == decontamination.contaminated_passages(docs, benchmark.limit(0)).count() == 0


def test_pipeline_keeps_documents_through_all_stages(spark, small):
    docs = corpus_pipeline.read_table(spark, small, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, small), "stage")
        sizes.append(docs.count())
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    assert sizes[0] > sizes[1] >= sizes[2] >= sizes[3] > 0 and sizes[4] == sizes[5] > 0
