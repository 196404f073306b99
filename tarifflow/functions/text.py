"""Text cleaning expressions over string columns.

All are built-in Spark expressions, so they run inside whole-stage codegen.
Java regexes need ``(?U)`` for ``\\s``, ``\\d``, ``\\W`` and ``\\b`` to follow
Unicode, as cleaned text holds NBSP, ideographic spaces and CJK characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Han ideographs: the basic block, used to detect Chinese text in a cell.
CJK_BASIC = r"[\x{4e00}-\x{9fff}]"
# Han ideographs to remove from rate cells: basic block, extension A,
# extension B, extensions C-E (three adjacent ranges merged).
CJK_ALL = r"[\x{4e00}-\x{9fff}\x{3400}-\x{4dbf}\x{20000}-\x{2a6df}\x{2a700}-\x{2ceaf}]+"
# A capital R standing alone: next to punctuation, with the space on its other
# side, and anywhere else. Neighbours are only looked at, so that two markers
# can share one.
R_AT_PUNCTUATION = r"(?U)(?:\s|(?<!\w))R(?=[^\w\s])|(?<=[^\w\s])R(?:\s|(?!\w))"
LONE_R = r"(?U)(?<!\w)R(?!\w)"
# Stray unit tokens in goods text (whole words, case-sensitive).
UNIT_NOISE = r"(?U)\bo\b|\bg\b|\bkg\b"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squash_whitespace(c) -> Column:
    """Collapse Unicode whitespace runs to one space; strip both ends."""
    return F.trim(F.regexp_replace(col(c), r"(?U)\s+", " "))


def strip_ws(c) -> Column:
    """Strip Unicode whitespace from both ends only."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def normalize_dashes(c) -> Column:
    """Goods text dash clean-up, in order: '=-' to '-', '=' dropped, '--' to
    '-' (one left-to-right pass), dashes and spaces stripped from both ends,
    one space on each side of every dash, whitespace collapsed."""
    s = F.replace(col(c), F.lit("=-"), F.lit("-"))
    s = F.replace(s, F.lit("="), F.lit(""))
    s = F.replace(s, F.lit("--"), F.lit("-"))
    s = F.regexp_replace(s, r"^[- ]+|[- ]+$", "")
    s = F.replace(s, F.lit("-"), F.lit(" - "))
    return squash_whitespace(s)


def first_match(c, patterns: list[str]) -> Column:
    """The match of the first pattern that matches at all, else null."""
    return F.coalesce(*[F.regexp_substr(col(c), F.lit(p)) for p in patterns])


def strip_cjk(c) -> Column:
    """Remove runs of Han characters; null stays null."""
    return F.regexp_replace(col(c), CJK_ALL, "")


def strip_lone_r(c) -> Column:
    """Remove stand-alone R markers. Punctuation next to the marker stays,
    otherwise it leaves one space; spaces collapse, ends are stripped and an
    empty result becomes null. 'RCEP' is untouched."""
    beside = F.regexp_replace(col(c), R_AT_PUNCTUATION, "")
    return F.nullif(squash_whitespace(F.regexp_replace(beside, LONE_R, " ")), F.lit(""))


def strip_unit_tokens(c) -> Column:
    """Drop whole-word 'o', 'g', 'kg', then collapse whitespace."""
    return squash_whitespace(F.regexp_replace(col(c), UNIT_NOISE, ""))


def replace_symbol(c, old: str = "?", new: str = "∆") -> Column:
    """Replace every ``old`` with ``new`` (default: '?' to the delta sign)."""
    return F.replace(col(c), F.lit(old), F.lit(new))


def first_token(c) -> Column:
    """First whitespace-separated token; null when there is none."""
    return F.regexp_substr(col(c), F.lit(r"(?U)\S+"))


def last_token(c) -> Column:
    """Last whitespace-separated token; null when there is none."""
    return F.nullif(F.regexp_extract(col(c), r"(?U)(\S+)\s*$", 1), F.lit(""))


def tokens(c) -> Column:
    """Whitespace-separated tokens (empty array for blank text)."""
    return F.regexp_extract_all(col(c), F.lit(r"(?U)(\S+)"), 1)


def trim_before(c, marker: str) -> Column:
    """Text from the first ``marker`` on; unchanged when absent."""
    pos = F.instr(col(c), marker)
    return F.when(pos > 0, col(c).substr(pos, F.lit(1 << 30))).otherwise(col(c))
