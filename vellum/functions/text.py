"""Text expressions: word counts, tokens for term statistics, names and templates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A term: two or more letters, digits or underscores. Unlike Java's plain \w this keeps accented words whole.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

#: A word: a maximal run of characters that are not Unicode white space.
WORD_PATTERN = r"[^\s\p{Z}\x{0085}\x{200B}]+"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def word_count(col: str | Column) -> Column:
    """Number of maximal runs of non-white-space characters (0 for an empty string, null for null)."""
    return F.regexp_count(_c(col), F.lit(r"(?U)\S+"))


def terms(col: str | Column) -> Column:
    """Array of terms of the Unicode lower-cased text, in text order.

    The maximal runs of letters, digits and underscores of two or more characters: the text
    is split on runs of other characters and short pieces dropped, which is the same set
    of matches as ``TERM_PATTERN`` and much cheaper than extracting them one by one.
    """
    pieces = F.split(F.lower(_c(col)), r"[^\p{L}\p{N}_]+")
    return F.filter(pieces, lambda t: F.length(t) >= 2)


def split_name(col: str | Column) -> tuple[Column, Column]:
    """First and second space-separated word; later words are dropped, the second may be null."""
    parts = F.split(_c(col), " ", 3)
    return F.get(parts, 0), F.get(parts, 1)


def render_template(template: str, **columns: str | Column) -> Column:
    """Fill ``{name}`` placeholders of ``template`` from columns, as one ``concat``.

    A null column renders as an empty string, so every row gets a prompt.
    """
    import re

    pieces: list[Column] = []
    pos = 0
    for m in re.finditer(r"\{(\w+)\}", template):
        if m.start() > pos:
            pieces.append(F.lit(template[pos:m.start()]))
        pieces.append(F.coalesce(_c(columns[m.group(1)]).cast("string"), F.lit("")))
        pos = m.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    return F.concat(*pieces) if pieces else F.lit("")
