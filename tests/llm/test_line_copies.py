"""How lines are read before they are compared, and which of them are compared."""

import random
import string

import numpy as np
from pyspark.sql import functions as F

from tests.llm.test_operators import edits
from vellum.llm import line_copies
from vellum.llm.edits import within_edits


def test_lines_are_equal_whatever_white_space_they_have(spark):
    texts = ["one two", "One\ttwo", "one  two", " one two\r", "one\v\ftwo ", "\tONE \t two", "onetwo", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in line_copies.repeated_lines(docs).collect()} == set(range(1, 6))


def test_lines_that_share_two_short_words_do_not_meet(spark):
    # Made-up lines: all have the same two longest words in the same place.
    pick = random.Random(3)
    word = lambda: "".join(pick.choices(string.ascii_lowercase, k=4))
    texts = [" ".join([word(), word(), "seven", "eight", word(), word(), word()]) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    distinct = line_copies._distinct_lines(line_copies._lines(docs)).withColumn("node", F.monotonically_increasing_id())
    assert line_copies._meetings(distinct).count() == 0


def test_edits_match_the_plain_distance():
    pick = random.Random(1)
    left, right = [], []
    for _ in range(400):
        text = pick.choices("abé😀", k=pick.randrange(30))
        left.append("".join(text))
        for _ in range(pick.randrange(8)):
            at = pick.randrange(len(text) + 1)
            text[at: at + pick.randrange(2)] = pick.choices("abé", k=pick.randrange(2))
        right.append("".join(text))
    distance = np.array([edits(a, b) for a, b in zip(left, right)])
    for most in range(7):
        assert (within_edits(left, right, np.full(len(left), most)) == (distance <= most)).all()
