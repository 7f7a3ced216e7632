"""Memory of word hashing."""

import tracemalloc

import pyarrow as pa

from vellum.llm.words import beside_texts, hash_words


def test_hashing_takes_little_memory():
    texts = pa.array(["some words " * 190_000])
    hash_words(texts)
    tracemalloc.start()
    hash_words(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 15 * texts.nbytes


def test_texts_beside_documents_follow_slices_and_are_not_copied():
    docs = pa.array([{"doc_id": i, "text": text} for i, text in enumerate(["a", None, "b c", ""])])
    batch = next(beside_texts([pa.RecordBatch.from_arrays([docs], names=["doc"]).slice(1, 2)]))
    assert batch.column("text").to_pylist() == [None, "b c"]
    assert batch.column("text").buffers()[2].address == docs.field("text").buffers()[2].address
