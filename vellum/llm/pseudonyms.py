r"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates are permuted within their own format by a keyed Feistel network, so equal
values get equal pseudonyms in every document, different values stay different, and a pseudonym
is as valid as the value it stands for:

- card and account numbers of 13 to 19 digits keep their length, separators and Luhn remainder;
- phone numbers keep their country code and separators, and all but the last ten digits;
- IPv4 addresses become other addresses;
- dates from 1900 to 2099 become other dates of that range in the same notation.

The name in an e-mail address, and secrets of 32 or more hexadecimal digits, are replaced by keyed
hashes of the same length. Values that fail their format's validation, like 31.02.2024, stay.

A null text stays null, and texts without such values stay as they are. Rows are changed one by
one, so repeated rows stay equal. Other columns are left out of the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What each kind of value looks like.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?<![\p{L}\p{N}])(?=\d*+[A-Fa-f])[0-9A-Fa-f]{32,}(?![\p{L}\p{N}])",
    "address": rf"(?<![\p{{L}}\p{{N}}.])(?:{_OCTET}\.){{3}}{_OCTET}(?![\p{{L}}\p{{N}}]|\.\d)",
    "date": r"(?<![\p{L}\p{N}./-])(?:(?:19|20)\d\d([-/.])\d\d\1\d\d|\d\d([-/.])\d\d\2(?:19|20)\d\d)(?![\p{L}\p{N}]|[/-]\d)",
    "phone": r"(?<![\p{L}\p{N}.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
             r"|\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\d{3}[.-]\d{2,3}[.-]\d{4})(?![\p{L}\p{N}])",
    "number": r"(?<![\p{L}\p{N}.])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])",
}
ANY = "|".join(PATTERNS.values()).replace(r"([-/.])\d\d\1", r"(?<sep>[-/.])\d\d\k<sep>").replace(r"([-/.])\d\d\2", r"(?<mark>[-/.])\d\d\k<mark>")

#: Days from 1900-01-01 to 2099-12-31, as a product for the two halves of the network.
_DAYS = (17, 4297)


def _draw(key: str, kind: str, step: Column, half: Column) -> Column:
    """A keyed number below 2**52."""
    text = F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), half.cast("string"))
    return F.conv(F.substring(F.sha2(text, 256), 1, 13), 16, 10).cast("long")


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """Permute the pairs ``(left, right)`` below ``(left_size, right_size)``; returns a struct ``l, r``.

    Each round adds a keyed number drawn from one half to the other half, which can be undone, so
    the whole is one to one.
    """
    def round_(half: Column, step: Column) -> Column:
        even = F.struct(F.pmod(half["l"] + _draw(key, kind, step, half["r"]), left_size).alias("l"), half["r"].alias("r"))
        odd = F.struct(half["l"].alias("l"), F.pmod(half["r"] + _draw(key, kind, step, half["l"]), right_size).alias("r"))
        return F.when(step % 2 == 0, even).otherwise(odd)

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, round_)


def _power(digits: Column) -> Column:
    return F.pow(F.lit(10), digits).cast("long")


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 20)."""
    n = F.length(digits)
    cut = F.floor(n / 2).cast("int")
    halves = feistel(digits.substr(F.lit(1), cut), digits.substr(cut + 1, n), _power(cut), _power(n - cut), key, kind)
    return _once(halves, lambda h: F.concat(F.lpad(h["l"].cast("string"), cut, F.lit("0")), F.lpad(h["r"].cast("string"), n - cut, F.lit("0"))))


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def luhn_sum(digits: Column) -> Column:
    """The Luhn checksum of a digit string; 0 modulo 10 for valid numbers."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(F.floor(digit * 2 / 10).cast("int") + digit * 2 % 10)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _permute_number(digits: Column, key: str) -> Column:
    """Permute all digits but the last, which restores the checksum's remainder."""
    n = F.length(digits)
    return _once(permute_digits(digits.substr(F.lit(1), n - 1), key, "number"),
                 lambda p: F.concat(p, F.pmod(luhn_sum(digits) - luhn_sum(F.concat(p, F.lit("0"))), F.lit(10)).cast("string")))


def _permute_phone(digits: Column, key: str) -> Column:
    kept = F.greatest(F.length(digits) - 10, F.lit(0))
    return F.concat(digits.substr(F.lit(1), kept), permute_digits(digits.substr(kept + 1, F.length(digits)), key, "phone"))


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order by ``digits``."""
    def put(done: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(F.concat(done["text"], F.when(is_digit, F.substring(digits, done["at"], F.lit(1))).otherwise(char)).alias("text"),
                        (done["at"] + is_digit.cast("int")).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    return F.aggregate(F.split(value, ""), start, put, lambda done: done["text"])


def _permute_address(value: Column, key: str) -> Column:
    part = lambda i: F.split_part(value, F.lit("."), F.lit(i)).cast("long")
    halves = feistel(part(1) * 256 + part(2), part(3) * 256 + part(4), F.lit(65536), F.lit(65536), key, "address")
    octets = lambda h: [F.floor(h[s] / 256).cast("string") if high else (h[s] % 256).cast("string") for s in ("l", "r") for high in (True, False)]
    return _once(halves, lambda h: F.concat_ws(".", *octets(h)))


def _permute_date(value: Column, key: str) -> Column:
    """Another date in the notation that reads ``value`` as a date; ``value`` if none does."""
    epoch = F.lit("1900-01-01").cast("date")

    def moved(day: Column, notation: str) -> Column:
        halves = feistel(F.floor(day / _DAYS[1]), day % _DAYS[1], F.lit(_DAYS[0]), F.lit(_DAYS[1]), key, "date")
        return _once(halves, lambda h: F.date_format(F.date_add(epoch, (h["l"] * _DAYS[1] + h["r"]).cast("int")), notation))

    out = value
    for notation in ("dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy", "dd-MM-yyyy", "yyyy.MM.dd", "yyyy/MM/dd", "yyyy-MM-dd"):
        day = F.datediff(F.try_to_timestamp(value, F.lit(notation)).cast("date"), epoch)
        out = F.when(day.isNotNull(), moved(day, notation)).otherwise(out)
    return out


def _hashed(value: Column, length: Column, key: str) -> Column:
    """``length`` hexadecimal digits drawn from the key and the value."""
    blocks = F.sequence(F.lit(0), F.floor(length / 64).cast("int"))
    return F.array_join(F.transform(blocks, lambda i: F.sha2(F.concat_ws("|", F.lit(key), i.cast("string"), value), 256)), "").substr(F.lit(1), length)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value."""
    digits = F.regexp_replace(value, r"\D", "")
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    letters = F.translate(_hashed(F.lower(value), F.length(name), key), "0123456789", "ghijkmnpqr")
    full = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    return (F.when(value.contains("@"), F.concat(letters, F.lit("@"), host))
            .when(full("address"), _permute_address(value, key))
            .when(full("date"), _permute_date(value, key))
            .when(full("secret"), _hashed(value, F.length(value), key))
            .when(full("phone"), _once(_permute_phone(digits, key), lambda d: _refill(value, d)))
            .otherwise(_once(_permute_number(digits, key), lambda d: _refill(value, d))))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_values`` of each document; ``n_values`` counts the values found in its text."""
    text = F.col("text")
    found = docs.select("doc_id", "text", F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).alias("values"))
    between = F.split(text, ANY, -1)
    changed = F.array_join(F.zip_with(between, F.transform("values", lambda v: pseudonym(v, key)),
                                      lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return found.select("doc_id", F.when(F.size("values") > 0, changed).otherwise(text).alias("text"),
                        F.when(F.col("values").isNull(), 0).otherwise(F.size("values")).cast("long").alias("n_values"))
