"""Fill-in-the-middle texts against a version that cuts with a regular expression."""

import re
from hashlib import sha256

from vellum.llm import fill_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digits = sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, change, order = (int(digits[i: i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or any(sign in text for sign in ("<P>", "<S>", "<M>")) or change % 100 >= 50:
        return doc_id, "plain", text, len(units), None, None
    new = f"<S>{suffix}<P>{prefix}<M>{middle}" if order % 100 < 80 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, "spm" if order % 100 < 80 else "psm", new, len(units), len(prefix), len(middle)


def test_texts_are_rearranged_and_restored(spark):
    texts = [None, "", " \n", "one", "é ü　x  ", "a <P> sign", "<P>", " many words\t" * 4000, "w" * 1_500_000 + " end", "near <P\n<S end"]
    rows = [(i, texts[i % len(texts)] if i % 3 else f"text {i} with some words", "clash") for i in range(80)] + [(None, "no id here", "clash")] * 2 + [(7, "again one", "clash")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    assembled = fill_middle.assemble_pieces(docs)
    want = [expected(i, text) for i, text, _ in rows]
    assert sorted(map(repr, (tuple(r) for r in fill_middle.new_texts(assembled).collect()))) == sorted(repr(w[:3]) for w in want)
    digest = lambda text: sha256((text or "").encode()).hexdigest()
    found = fill_middle.digest_round_trip(fill_middle.restore_pieces(assembled)).collect()
    assert sorted(repr(tuple(r)) for r in found) == sorted(
        repr((i, n, form, prefix, middle, digest(new), digest(text))) for (i, form, new, n, prefix, middle), (_, text, _) in zip(want, rows))
    assert {w[1] for w in want} == {"plain", "spm", "psm"}
    assert fill_middle.new_texts(fill_middle.assemble_pieces(docs.limit(0))).count() == 0
