"""Find licence notices in texts by the relative positions of their rare words.

Every notice is a run of words with key phrases that no copy may lack. From how many documents hold
each of those words, the rarest word of a notice's phrases becomes its entry in the index. Wherever
that word stands in a text, the notice must have begun a fixed number of words before; the other rare
words are looked up at the places that follow from there, and the key phrases are compared word by
word. So copies with changed words are found too, as long as their phrases are whole. ``share`` is
how much of the rare words' weight (their inverse document frequency) stands in place.

Words are runs of letters, digits and all characters beyond ASCII, in lower case. All places
count, also repeated ones. Null and empty texts have no words and no places. Rows are scanned one by
one, so repeated rows, null ids and other columns don't matter; an empty table gives none.
"""

from __future__ import annotations

from functools import reduce
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """A licence's label, the words of one of its notices, and the phrases within that every copy has."""

    label: str
    words: str
    phrases: tuple[str, ...]


#: Names of licences, which count wherever they stand.
NAMES = tuple(Notice(label, name, (name,)) for label, name in (
    ("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")))
#: Opening words of the notices that common licences ask to be included, or that name them.
NOTICES = NAMES + (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
           ("hereby granted free of charge",)),
    Notice("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at",
           ("except in compliance with the license",)),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
           ("redistribute it and or modify it",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
           ("source and binary forms",)),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
           ("with or without fee",)),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license", ("mozilla public license",)),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", ("commons attribution noncommercial",)),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license", ("commons attribution 4 0",)),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", ("released into the public domain",)))
#: Most rare words of a notice that are looked up, and the least share of their weight that makes a copy.
RARE_WORDS, LEAST_SHARE = 8, 0.5


def split_words(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_weights(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> dict[str, float]:
    """Inverse document frequency over all ``docs`` of every word of the notices."""
    known = sorted({word for notice in notices for word in notice.words.split()})
    # The empty word, which no text has, counts the documents.
    held = F.concat(F.array_intersect(split_words(F.col("text")), F.array(*map(F.lit, known))), F.array(F.lit("")))
    found = dict(map(tuple, docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()))
    return {word: log((1 + found.get("", 0)) / (1 + found.get(word, 0))) + 1 for word in known}


def _copy_at(words: Column, at: Column, which: int, notice: Notice, weights: dict[str, float]) -> Column:
    """The notice that has its index word at place ``at`` of a text: ``notice, start, share``, or null."""
    own = notice.words.split()
    keys = set()
    for phrase in notice.phrases:
        size = phrase.count(" ") + 1
        first = next(i for i in range(len(own)) if " ".join(own[i: i + size]) == phrase)
        keys |= set(range(first, first + size))
    rarest = sorted(range(len(own)), key=lambda i: (-weights[own[i]], i))
    lead = next(i for i in rarest if i in keys)
    stands = lambda i: F.get(words, at + (i - lead)) == own[i]
    rare = rarest[:RARE_WORDS]
    weight = reduce(Column.__add__, (F.when(stands(i), weights[own[i]]).otherwise(0.0) for i in rare))
    whole = reduce(Column.__and__, map(stands, [lead, *sorted(keys - {lead})]))
    return F.when(whole, F.struct(F.lit(which).alias("notice"), (at - lead).alias("start"), (weight / sum(weights[own[i]] for i in rare)).alias("share")))


def index_word(notice: Notice, weights: dict[str, float]) -> str:
    """The rarest word of a notice's key phrases."""
    return min((word for phrase in notice.phrases for word in phrase.split()), key=lambda word: -weights[word])


def find_licences(docs: DataFrame, weights: dict[str, float], notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``doc_id, n_words, places`` of each document.

    ``places`` has a ``notice`` (its number in ``notices``), ``start`` (in words from 0) and ``share``
    for every place where a notice's key phrases stand.
    """
    leads = sorted({index_word(notice, weights) for notice in notices})
    # Through explode, no later filter can move the split into the lambdas below, where it would run once per word.
    words = docs.select("doc_id", F.explode(F.array(split_words(F.col("text")))).alias("words"))
    places = F.array_compact(F.transform("words", lambda word, at: F.when(word.isin(leads), at)))
    hits = words.select("doc_id", "words", F.when(F.arrays_overlap("words", F.array(*map(F.lit, leads))), places).otherwise(F.array().cast("array<int>")).alias("hits"))
    found = F.flatten(F.transform("hits", lambda at: F.array_compact(F.array(*(
        _copy_at(F.col("words"), at, i, notice, weights) for i, notice in enumerate(notices))))))
    return hits.select("doc_id", F.size("words").cast("long").alias("n_words"), found.alias("places"))


def label_documents(found: DataFrame, notices: tuple[Notice, ...] = NOTICES, names: int = len(NAMES)) -> DataFrame:
    """What :func:`find_licences` says about each document as a whole.

    The first ``names`` notices are names of licences: ``n_base`` counts their places, between
    ``first_word`` and ``last_word``, and ``base_labels`` has their labels. ``labels`` also has those of
    the notices copied closely enough, and ``score`` is the highest share found.
    """
    label = F.array(*(F.lit(notice.label) for notice in notices))
    named = F.filter("places", lambda p: p["notice"] < names)
    copied = F.filter("places", lambda p: p["share"] >= LEAST_SHARE)
    starts = F.transform("named", lambda p: p["start"].cast("long"))
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(
        F.array_distinct(F.transform(places, lambda p: p["notice"])), lambda i: F.get(label, i)))), ",")
    return found.select("doc_id", "n_words", "places", named.alias("named"), copied.alias("copied")).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined("named").alias("base_labels"), joined("copied").alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))
