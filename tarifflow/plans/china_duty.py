"""China duty schedule: repairing stacked PDF table rows.

The ruled duty schedule comes out of PDF extraction as stacked rows whose
rate values drift one column left or right, with Chinese text, stray 'R'
markers, '?' in place of the delta sign and codes that lost zeros. Each job
here is one repair step over ``cn_stacked_rows`` (read from ``root``), and
:func:`china_drift_repair` runs the whole chain.

Reference SQL constants (DuckDB, tables as views under their names) state
what the single-step jobs return; tests compare the jobs with them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.functions import codes as C
from tarifflow.functions import text as T
from tarifflow.operators import filters, ordering, repair
from tarifflow.sources import snapshot, tables
from tarifflow.sources.tables import STACKED_COLUMNS

COLS = list(STACKED_COLUMNS)
RATE_COLS = COLS[1:]
ORDER = ["doc_id", "page_no", "row_no", "row_id"]


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return tables.stacked_rows(spark, root)


def _out(df: DataFrame) -> DataFrame:
    return df.select("row_id", *COLS)


# -- single repair steps --------------------------------------------------

def shift_in_trailing_token(spark: SparkSession, root: str) -> DataFrame:
    """Move a rate stuck at the end of the code cell into the MFN column."""
    return _out(repair.shift_in_trailing_token(_rows(spark, root), COLS))


def shift_right_on_cjk(spark: SparkSession, root: str) -> DataFrame:
    """Chinese text spilled into the agreement rate: push values right."""
    return _out(repair.shift_right_on_cjk(_rows(spark, root), COLS))


def move_continuation_rate(spark: SparkSession, root: str) -> DataFrame:
    """On continuation lines, move the MFN value into the agreement rate."""
    return _out(repair.move_continuation_rate(_rows(spark, root)))


def move_mo_parties(spark: SparkSession, root: str) -> DataFrame:
    """Agreement-party text naming Macao moves to the parties column."""
    return _out(repair.move_on_match(_rows(spark, root)))


def shift_left_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Both agreement cells hold numbers: pull every value one column left."""
    return _out(repair.shift_left_numeric(_rows(spark, root), COLS))


def promote_trailing_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Decimal rate at the end of the code cell moves into MFN."""
    return _out(repair.promote_trailing_decimal(_rows(spark, root)))


def strip_cjk_and_marker(spark: SparkSession, root: str) -> DataFrame:
    """Remove Chinese characters, then stand-alone R markers, from rates."""
    return _out(repair.strip_cjk_and_marker(_rows(spark, root), RATE_COLS))


def replace_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Restore the delta sign lost as '?' in all eleven columns."""
    return _out(repair.replace_symbol(_rows(spark, root), COLS))


def split_rate_by_arity(spark: SparkSession, root: str) -> DataFrame:
    """Join the trailing rate columns, split into special, class, general."""
    df = _rows(spark, root).select(
        "row_id", repair.join_columns(["special", "general", "return_general", "over1"]).alias("joined"))
    special, klass, general = repair.split_by_arity(F.col("joined"))
    return df.select("row_id", "joined", special.alias("special"), klass.alias("class"),
                     general.alias("general"))


def padded_code(code: Column, others: Sequence[str]) -> Column:
    """Padded 4+4 code, except on rows whose other cells are all null or all ''
    (those keep the code as it is)."""
    all_null = F.lit(True)
    all_blank = F.lit(True)
    for c in others:
        all_null = all_null & F.col(c).isNull()
        all_blank = all_blank & F.coalesce(F.col(c) == "", F.lit(False))
    return F.when(all_null | all_blank, code).otherwise(C.pad_code(code))


def pad_codes(spark: SparkSession, root: str) -> DataFrame:
    """Take the code from the code cell and restore lost zeros (4+4 form)."""
    df = _rows(spark, root).withColumn("code", T.first_token("code_text"))
    return df.select("row_id", "code", padded_code(F.col("code"), RATE_COLS).alias("padded"))


# -- audits and filters ---------------------------------------------------

def overflow_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose both overflow columns are filled."""
    return filters.overflow_rows(_rows(spark, root)).select("row_id", "code_text", "over1", "over2")


def cjk_audit_context(spark: SparkSession, root: str) -> DataFrame:
    """Rows with Chinese text in the agreement rate and the five rows after
    each, per document in row order."""
    df = _rows(spark, root)
    out = ordering.rows_after_match(df, F.col("agr_rate").rlike(T.CJK_BASIC),
                                    ["page_no", "row_no", "row_id"], ["doc_id"], after=5)
    return out.select("row_id", "hit", "agr_rate")


def noise_free(df: DataFrame, cols: Sequence[str] = COLS) -> DataFrame:
    """Drop 'ex' sub-lines, empty rows and rows with no letter or digit."""
    return (df.filter(~filters.prefixed("code_text", "ex"))
              .filter(~filters.all_empty(cols))
              .filter(filters.has_alnum(cols)))


def drop_noise_rows(spark: SparkSession, root: str) -> DataFrame:
    """Noise rows dropped; kept rows renumbered in source order."""
    kept = noise_free(_rows(spark, root))
    return ordering.renumber(kept, ORDER, "seq").select("row_id", "seq", "code_text")


def renumber_rows(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free numbers over rows with a code cell, in source order."""
    kept = _rows(spark, root).filter(F.col("code_text").isNotNull())
    return ordering.renumber(kept, ORDER, "n").select("row_id", "n")


def snapshot_stage(spark: SparkSession, root: str) -> DataFrame:
    """Save the stacked rows as a named stage table and read it back."""
    df = _rows(spark, root)
    return snapshot.snapshot(df, snapshot.stage_root(spark), "cn_stacked_rows").select("row_id", *COLS)


# -- user steps and the full chain ----------------------------------------

Step = Callable[[DataFrame], DataFrame]


def cell_rule(fn: Callable[[Column], Column], cols: Sequence[str]) -> Step:
    """A step applying a column expression to each listed column."""
    def step(df: DataFrame) -> DataFrame:
        return df.select(*[fn(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])
    return step


def row_rule(fires: Column, updates: dict[str, Column]) -> Step:
    """A step that rewrites columns of the rows where ``fires`` holds."""
    return lambda df: repair.apply_rule(df, fires, updates)


def row_filter(keep: Column) -> Step:
    """A step keeping rows where ``keep`` is true."""
    return lambda df: df.filter(F.coalesce(keep, F.lit(False)))


def apply_steps(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply user cell rules, row rules and row filters in order."""
    for step in steps:
        df = df.transform(step)
    return df


def apply_user_steps(spark: SparkSession, root: str) -> DataFrame:
    """A sample of user steps over the stacked rows: squash whitespace in all
    cells, upper-case the class markers, move an MFN written as 'Free' into
    the agreement rate when that is empty, and keep rows with a code cell."""
    steps = [
        cell_rule(T.squash_whitespace, COLS),
        cell_rule(F.upper, ["agr_parties"]),
        row_rule((F.col("mfn") == "Free") & F.col("agr_rate").isNull(),
                 {"agr_rate": F.col("mfn"), "mfn": F.lit(None).cast("string")}),
        row_filter(F.col("code_text").isNotNull()),
    ]
    return apply_steps(_rows(spark, root), steps).select("row_id", *COLS)


def repair_chain(df: DataFrame) -> DataFrame:
    """The full drift repair over stacked rows.

    Order: trailing rate into MFN; CJK spill shifted right; continuation rate;
    Macao parties; CJK and R markers stripped; numeric pairs shifted left;
    trailing rate columns joined and split into special, class and general;
    the code taken from the code cell; trailing decimal promoted; 'ex',
    empty and noise rows dropped; '?' restored to the delta sign; codes
    (digits and dots only) padded to 4+4, other first tokens give no code.
    """
    df = repair.shift_in_trailing_token(df, COLS)
    df = repair.shift_right_on_cjk(df, COLS)
    df = repair.move_continuation_rate(df)
    df = repair.move_on_match(df)
    df = repair.strip_cjk_and_marker(df, RATE_COLS)
    df = repair.shift_left_numeric(df, COLS)
    joined = repair.join_columns(["special", "general", "return_general", "over1"])
    df = df.withColumn("__joined", joined)
    special, klass, general = repair.split_by_arity(F.col("__joined"))
    df = df.select(*[c for c in df.columns if c not in ("special", "general", "__joined")],
                   special.alias("special"), klass.alias("class"), general.alias("general"))
    df = repair.promote_trailing_decimal(df)
    df = df.withColumn("code", T.first_token("code_text"))
    df = repair.row_barrier(df)
    out_cols = ["code_text", "mfn", "agr_rate", "agr_parties", "special", "class", "general"]
    df = noise_free(df, out_cols)
    df = repair.replace_symbol(df, out_cols)
    code_like = F.coalesce(F.col("code").rlike(r"^[0-9]+(\.[0-9]+)*$"), F.lit(False))
    return df.withColumn("hs_code", F.when(code_like, padded_code(F.col("code"), out_cols[1:])))


def china_drift_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repaired duty lines from the stacked schedule rows."""
    df = repair_chain(_rows(spark, root))
    return df.select("row_id", "doc_id", "page_no", "row_no", "hs_code", "code_text", "mfn",
                     "agr_rate", "agr_parties", "special", "class", "general")


# -- reference SQL (DuckDB) -------------------------------------------------

_C = ", ".join(COLS)

SHIFT_IN_TRAILING_TOKEN_SQL = f"""
WITH t AS (
  SELECT *, nullif(regexp_extract(code_text, '(\\S+)\\s*$', 1), '') AS tok,
         regexp_extract_all(code_text, '\\S+') AS toks
  FROM cn_stacked_rows),
f AS (
  SELECT *, coalesce(regexp_matches(tok, '^\\d+[∆Δ]\\d+$|^\\d+$'), false)
            AND NOT coalesce(len(toks) = 1 AND regexp_matches(toks[1], '^\\d{{4}}\\.\\d{{4}}$|^\\d{{8}}$'), false) AS fires
  FROM t)
SELECT row_id, code_text,
  CASE WHEN fires THEN tok ELSE mfn END AS mfn,
  CASE WHEN fires THEN mfn ELSE agr_rate END AS agr_rate,
  CASE WHEN fires THEN agr_rate ELSE agr_parties END AS agr_parties,
  CASE WHEN fires THEN agr_parties ELSE special END AS special,
  CASE WHEN fires THEN special ELSE general END AS general,
  CASE WHEN fires THEN general ELSE return_general END AS return_general,
  CASE WHEN fires THEN return_general ELSE over1 END AS over1,
  CASE WHEN fires THEN over1 ELSE over2 END AS over2,
  CASE WHEN fires THEN over2 ELSE guard1 END AS guard1,
  CASE WHEN fires THEN guard1 ELSE guard2 END AS guard2
FROM f
"""

SHIFT_RIGHT_ON_CJK_SQL = """
WITH f AS (SELECT *, coalesce(regexp_matches(agr_rate, '[\\x{4e00}-\\x{9fff}]'), false) AS fires
           FROM cn_stacked_rows)
SELECT row_id, code_text, mfn,
  CASE WHEN fires THEN NULL ELSE agr_rate END AS agr_rate,
  CASE WHEN fires THEN agr_rate ELSE agr_parties END AS agr_parties,
  CASE WHEN fires THEN agr_parties ELSE special END AS special,
  CASE WHEN fires THEN special ELSE general END AS general,
  CASE WHEN fires THEN general ELSE return_general END AS return_general,
  CASE WHEN fires THEN return_general ELSE over1 END AS over1,
  CASE WHEN fires THEN over1 ELSE over2 END AS over2,
  CASE WHEN fires THEN over2 ELSE guard1 END AS guard1,
  CASE WHEN fires THEN guard1 ELSE guard2 END AS guard2
FROM f
"""

MOVE_CONTINUATION_RATE_SQL = f"""
WITH f AS (SELECT *, NOT coalesce(regexp_matches(code_text, '\\d+\\.\\d+'), false)
                     AND mfn IS NOT NULL AS fires
           FROM cn_stacked_rows)
SELECT row_id, code_text,
  CASE WHEN fires THEN NULL ELSE mfn END AS mfn,
  CASE WHEN fires THEN mfn ELSE agr_rate END AS agr_rate,
  agr_parties, special, general, return_general, over1, over2, guard1, guard2
FROM f
"""

MOVE_MO_PARTIES_SQL = """
WITH f AS (SELECT *, coalesce(regexp_matches(agr_rate, '(?i)mo'), false) AS fires FROM cn_stacked_rows)
SELECT row_id, code_text, mfn,
  CASE WHEN fires THEN NULL ELSE agr_rate END AS agr_rate,
  CASE WHEN fires THEN agr_rate ELSE agr_parties END AS agr_parties,
  special, general, return_general, over1, over2, guard1, guard2
FROM f
"""

SHIFT_LEFT_NUMERIC_SQL = """
WITH f AS (SELECT *, coalesce(regexp_matches(agr_rate, '^[+-]?[0-9]*\\.?[0-9]+$')
                          AND regexp_matches(agr_parties, '^[+-]?[0-9]*\\.?[0-9]+$'), false) AS fires
           FROM cn_stacked_rows)
SELECT row_id, code_text,
  CASE WHEN fires THEN agr_rate ELSE mfn END AS mfn,
  CASE WHEN fires THEN agr_parties ELSE agr_rate END AS agr_rate,
  CASE WHEN fires THEN special ELSE agr_parties END AS agr_parties,
  CASE WHEN fires THEN general ELSE special END AS special,
  CASE WHEN fires THEN return_general ELSE general END AS general,
  CASE WHEN fires THEN over1 ELSE return_general END AS return_general,
  CASE WHEN fires THEN over2 ELSE over1 END AS over1,
  CASE WHEN fires THEN guard1 ELSE over2 END AS over2,
  CASE WHEN fires THEN guard2 ELSE guard1 END AS guard1,
  CASE WHEN fires THEN NULL ELSE guard2 END AS guard2
FROM f
"""

PROMOTE_TRAILING_DECIMAL_SQL = """
WITH t AS (
  SELECT *, nullif(regexp_extract(code_text, '(\\S+)\\s*$', 1), '') AS tok,
         regexp_extract_all(code_text, '\\S+') AS toks
  FROM cn_stacked_rows),
f AS (
  SELECT *, coalesce(regexp_matches(tok, '^\\d+\\.\\d+$'), false)
            AND NOT coalesce(len(toks) = 1 AND regexp_matches(toks[1], '^\\d{4}\\.\\d{4}$|^\\d{8}$'), false)
            AND (agr_rate IS NULL OR agr_rate = '') AS fires
  FROM t)
SELECT row_id, code_text,
  CASE WHEN fires THEN tok ELSE mfn END AS mfn,
  CASE WHEN fires THEN mfn ELSE agr_rate END AS agr_rate,
  agr_parties, special, general, return_general, over1, over2, guard1, guard2
FROM f
"""


def _strip_sql(c: str) -> str:
    no_cjk = (f"regexp_replace({c}, '[\\x{{4e00}}-\\x{{9fff}}\\x{{3400}}-\\x{{4dbf}}"
              f"\\x{{20000}}-\\x{{2a6df}}\\x{{2a700}}-\\x{{2ceaf}}]+', '', 'g')")
    marked = (f"regexp_replace({no_cjk}, '(?:^|\\s)R(?:\\s|$)|(?:^|\\s)R(\\W)|(\\W)R(?:\\s|$)', "
              f"chr(57344) || '\\1\\2' || chr(57345), 'g')")
    spaced = f"replace({marked}, chr(57344) || chr(57345), ' ')"
    plain = f"replace(replace({spaced}, chr(57344), ''), chr(57345), '')"
    return f"nullif(trim(regexp_replace({plain}, '\\s+', ' ', 'g')), '') AS {c}"


STRIP_CJK_AND_MARKER_SQL = ("SELECT row_id, code_text, "
                            + ", ".join(_strip_sql(c) for c in RATE_COLS)
                            + " FROM cn_stacked_rows")

REPLACE_SYMBOL_SQL = ("SELECT row_id, "
                      + ", ".join(f"replace({c}, '?', '∆') AS {c}" for c in COLS)
                      + " FROM cn_stacked_rows")

SPLIT_RATE_BY_ARITY_SQL = """
WITH j AS (
  SELECT row_id, nullif(concat_ws(' ', nullif(special, ''), nullif(general, ''),
                                   nullif(return_general, ''), nullif(over1, '')), '') AS joined
  FROM cn_stacked_rows),
t AS (SELECT *, regexp_extract_all(joined, '\\S+') AS toks FROM j)
SELECT row_id, joined,
  CASE WHEN len(toks) = 3 THEN toks[1] END AS special,
  CASE WHEN len(toks) = 3 THEN toks[2] WHEN len(toks) = 1 THEN toks[1] END AS class,
  CASE WHEN len(toks) = 3 THEN toks[3] END AS general
FROM t
"""

PAD_CODES_SQL = (
    "WITH t AS (SELECT *, nullif(regexp_extract(code_text, '(\\S+)', 1), '') AS code, "
    "regexp_replace(nullif(regexp_extract(code_text, '(\\S+)', 1), ''), '[ \"]', '', 'g') AS s "
    "FROM cn_stacked_rows) "
    "SELECT row_id, code, CASE WHEN (" + " AND ".join(f"{c} IS NULL" for c in RATE_COLS) + ") OR ("
    + " AND ".join(f"coalesce({c} = '', false)" for c in RATE_COLS) + ") THEN code "
    "WHEN code IS NULL THEN '' "
    "WHEN strpos(s, '.') > 0 THEN lpad(split_part(s, '.', 1), 4, '0') || '.' || "
    "rpad(substr(s, strpos(s, '.') + 1), 4, '0') "
    "ELSE lpad(substr(s, 1, 4), 4, '0') || '.' || rpad(substr(s, 5), 4, '0') END AS padded FROM t"
)

OVERFLOW_AUDIT_SQL = """
SELECT row_id, code_text, over1, over2 FROM cn_stacked_rows
WHERE over1 IS NOT NULL AND over2 IS NOT NULL
"""

CJK_AUDIT_CONTEXT_SQL = """
WITH n AS (
  SELECT row_id, agr_rate, doc_id,
         coalesce(regexp_matches(agr_rate, '[\\x{4e00}-\\x{9fff}]'), false) AS hit,
         row_number() OVER (PARTITION BY doc_id ORDER BY page_no, row_no, row_id) AS rn
  FROM cn_stacked_rows),
c AS (
  SELECT n.*, max(CASE WHEN hit THEN 1 ELSE 0 END) OVER (
           PARTITION BY doc_id ORDER BY rn ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS covered
  FROM n)
SELECT row_id, hit, agr_rate FROM c WHERE covered = 1
"""

DROP_NOISE_ROWS_SQL = (
    "WITH k AS (SELECT * FROM cn_stacked_rows WHERE NOT coalesce(lower(code_text) LIKE 'ex%', false) "
    "AND NOT (" + " AND ".join(f"({c} IS NULL OR {c} = '')" for c in COLS) + ") "
    "AND regexp_matches(concat_ws('', " + ", ".join(COLS) + "), '[a-zA-Z0-9]')) "
    "SELECT row_id, row_number() OVER (ORDER BY doc_id, page_no, row_no, row_id) - 1 AS seq, code_text FROM k"
)

RENUMBER_ROWS_SQL = """
SELECT row_id, row_number() OVER (ORDER BY doc_id, page_no, row_no, row_id) - 1 AS n
FROM cn_stacked_rows WHERE code_text IS NOT NULL
"""

SNAPSHOT_STAGE_SQL = f"SELECT row_id, {_C} FROM cn_stacked_rows"
