"""Expressions over tariff codes. A code is always a string: treating codes as
numbers loses leading and trailing zeros."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarifflow.functions.text import col

# Section numerals I-XXI in order; a section's rank is its 1-based place.
SECTION_NUMERALS = (
    "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix", "x", "xi",
    "xii", "xiii", "xiv", "xv", "xvi", "xvii", "xviii", "xix", "xx", "xxi",
)


def pad_code(c) -> Column:
    """Restore lost zeros in 4+4 form.

    Spaces and double quotes are removed; the code splits at its first dot,
    else after four characters; the head is left-padded and the tail
    right-padded with zeros to four, each cut to four; a null code gives ''.
    No digit check is made: '9301.10.00' gives '9301.10.0'.
    """
    s = F.regexp_replace(col(c), r'[ "]', "")
    dot = F.instr(s, ".")
    head = F.when(dot > 0, F.substring_index(s, ".", 1)).otherwise(s.substr(1, 4))
    tail = F.when(dot > 0, s.substr(dot + 1, F.lit(1 << 30))).otherwise(s.substr(5, 1 << 30))
    padded = F.concat(F.lpad(head, 4, "0"), F.lit("."), F.rpad(tail, 4, "0"))
    return F.when(col(c).isNull(), F.lit("")).otherwise(padded)


def code_to_id(c) -> Column:
    """'dddd.dddd' (quoted or not) to its digits, when there are 4 or more;
    any other form gives null."""
    s = F.regexp_replace(col(c), r'^"+|"+$', "")
    m = s.rlike(r"^[0-9]+\.[0-9]+$")
    digits = F.concat(F.regexp_extract(s, r"^([0-9]+)\.", 1), F.regexp_extract(s, r"\.([0-9]+)$", 1))
    return F.when(m & (F.length(digits) >= 4), digits)


def lookup_id(c) -> Column:
    """Lookup id of a requested code: spaces and double quotes removed;
    plain digits, or 'digits.digits' joined; null unless 4+ digits."""
    s = F.regexp_replace(col(c), r'[ "]', "")
    digits = F.when(s.rlike(r"^[0-9]+$"), s).when(
        s.rlike(r"^[0-9]+\.[0-9]+$"), F.replace(s, F.lit("."), F.lit("")))
    return F.when(F.length(digits) >= 4, digits)


def code_prefix(c, n: int = 6) -> Column:
    """First ``n`` characters; a shorter code stays whole."""
    return F.substring(col(c), 1, n)


def protect_code(c) -> Column:
    """Wrap a code in literal quotes so spreadsheets keep its zeros."""
    return F.when(col(c).isNotNull(), F.concat(F.lit('"'), col(c), F.lit('"')))


def digits_only(c) -> Column:
    return F.regexp_replace(col(c), r"[^0-9]", "")


def section_rank(path) -> Column:
    """Section number from a file name such as 'section-IX.csv': the part of
    the base name after its first '-' up to the next '-' or '.', read as a
    numeral i-xxi in any case; anything else is 0."""
    base = F.regexp_extract(col(path), r"([^/]*)$", 1)
    part = F.when(F.instr(base, "-") > 0,
                  F.regexp_extract(base, r"^[^-]*-([^-.]*)", 1))
    numerals = F.array(*[F.lit(n) for n in SECTION_NUMERALS])
    return F.coalesce(F.array_position(numerals, F.lower(part)).cast("int"), F.lit(0))
