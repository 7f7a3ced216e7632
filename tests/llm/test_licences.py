"""Licence notices against a search for whole phrases, and on changed copies."""

import re

from vellum.llm import licences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NAMES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}


def named(text):
    words = WORD.findall((text or "").lower())
    places = sorted((i, label) for label, name in NAMES.items() for i in range(len(words)) if words[i: i + len(name.split())] == name.split())
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))


def test_names_match_plain_search(spark):
    texts = [None, "", " -- ", "MIT License", "the mit\n*license*, mit license", "mit-licensed license mit", "General  Public\tLicense & Apache License!",
             "license", "éMIT License", "general public general public license", "x " * 400_000 + "Apache License", "MIT License " * 3000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*texts, texts[3]])] + [(None, texts[4], "clash")], "doc_id long, text string, words string")
    found = licences.label_documents(licences.find_licences(docs, licences.word_weights(docs)))
    got = sorted(repr(tuple(r)[:6]) for r in found.collect())
    assert got == sorted(repr((r.doc_id, *named(r.text))) for r in docs.collect())
    assert found.where("score not between 0 and 1").count() == 0
    none = docs.limit(0)
    assert licences.label_documents(licences.find_licences(none, licences.word_weights(none))).count() == 0


def test_changed_notices_are_found(spark):
    mit = next(n for n in licences.NOTICES if n.label == "mit" and n not in licences.NAMES)
    changed = mit.words.replace("any person", "every one").replace("copy", "version")
    broken = mit.words.replace("free of charge", "for a fee")
    elsewhere = " ".join(sorted(mit.words.split())) + " hereby granted free of charge"
    docs = spark.createDataFrame(enumerate([f"Start. {mit.words}", changed, broken, elsewhere]), "doc_id long, text string")
    rows = licences.label_documents(licences.find_licences(docs, licences.word_weights(docs))).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["mit", "mit", "", ""]
    assert [r.n_base for r in rows] == [0, 0, 0, 0]
    assert rows[0].score > 0.999 and 0.5 <= rows[1].score < 1 and rows[2].score == 0 and rows[3].score < 0.5
