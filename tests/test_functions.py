"""Hand-derived vectors for the column functions, rules and operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarifflow.functions import codes as C
from tarifflow.functions import text as T
from tarifflow.operators import filters
from tarifflow.sources.tables import STACKED_COLUMNS


def one_col(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_normalize_dashes(spark):
    assert one_col(spark, ["=--Pure-bred  animals", "a---b", None], T.normalize_dashes) == [
        "Pure - bred animals", "a - - b", None]


def test_strip_cjk_then_lone_r(spark):
    fn = lambda c: T.strip_lone_r(T.strip_cjk(c))
    assert one_col(spark, ["0东盟AS", "5 R 6", "5,R", "R,5", "RCEP", "R", None, ""], fn) == [
        "0AS", "5 6", "5,", ",5", "RCEP", None, None, None]


def test_neighbouring_markers_share_a_border(spark):
    assert one_col(spark, ["5,R,6", "R R 5", "a R R"], T.strip_lone_r) == ["5,,6", "5", "a"]


def test_unit_tokens(spark):
    assert one_col(spark, ["over 8 kg of dog", "o g kg", "kgs"], T.strip_unit_tokens) == [
        "over 8 of dog", "", "kgs"]


def test_replace_symbol(spark):
    assert one_col(spark, ["6?0", None, "x"], T.replace_symbol) == ["6∆0", None, "x"]


def test_pad_code(spark):
    vals = ["101.21", "01012100", "12", None, "1012100", "9301.10.00", '"0101.2100"', "0101.2100"]
    assert one_col(spark, vals, C.pad_code) == [
        "0101.2100", "0101.2100", "0012.0000", "", "1012.1000", "9301.10.0", "0101.2100", "0101.2100"]


def test_pad_code_is_idempotent(spark):
    vals = ["101.21", "12", "1012100", "7", "123456789", "0.5"]
    once = one_col(spark, vals, C.pad_code)
    assert one_col(spark, once, C.pad_code) == once


def test_code_to_id(spark):
    assert one_col(spark, ['"0101.2100"', '"1.2"', "0101.2100", "01012100", " 0101.2100", "ex0101.21", None],
                   C.code_to_id) == ["01012100", None, "01012100", None, None, None, None]


def test_section_rank(spark):
    paths = ["a/section-IX.csv", "section-xxii.csv", "section-iii-old.csv", "sectionx.csv", "b/section-v.csv"]
    assert one_col(spark, paths, C.section_rank) == [9, 0, 3, 0, 5]


def test_prefixed_and_noise(spark):
    rows = [("EX0101", "a"), (" EX0101", "a"), (None, "a"), ("--", None), ("0101", "")]
    df = spark.createDataFrame(rows, "code_text string, mfn string")
    kept = df.filter(~filters.prefixed("code_text")).filter(filters.has_alnum(["code_text", "mfn"]))
    assert sorted(kept.collect(), key=str) == sorted(
        [(" EX0101", "a"), (None, "a"), ("0101", "")], key=lambda r: str(tuple(r)))


def stacked(spark, rows):
    padded = [tuple(list(r) + [None] * (len(STACKED_COLUMNS) - len(r))) for r in rows]
    schema = ", ".join(f"{c} string" for c in STACKED_COLUMNS)
    return spark.createDataFrame(padded, schema)


def first(df, n=4):
    return tuple(df.collect()[0][:n])
