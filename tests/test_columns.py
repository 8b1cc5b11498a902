"""Column expressions on small hand-built rows, odd values included."""

from pyspark.sql import functions as F

from cargobay.functions import base_name, glob_to_regex, is_identifier, lenient_int, strip_quotes, strip_space


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_lenient_int_keeps_and_drops_like_a_non_ansi_cast(spark):
    kept = ["19", "41", "41.9", " 30 ", "30.", "+25"]
    dropped = ["18.9x", "3e1", "abc", "99999999999", None, ""]
    assert _one(spark, kept, lenient_int) == [19, 41, 41, 30, 30, 25]
    assert _one(spark, dropped, lenient_int) == [None] * len(dropped)
    assert _one(spark, ["18.9", "-7.5"], lenient_int) == [18, -7]


def test_identifier_rule(spark):
    good = ["_a", "a" * 64, "A1_b"]
    bad = ["1a", "a b", "età", "a" * 65, "", "a\n"]
    assert _one(spark, good, is_identifier) == [True] * 3
    assert _one(spark, bad, is_identifier) == [False] * len(bad)


def test_strip_space_removes_tabs_and_newlines(spark):
    assert _one(spark, ["\t a b \n", "x", "  "], strip_space) == ["a b", "x", ""]


def test_strip_quotes_and_base_name(spark):
    assert _one(spark, ['"abc"', "abc", '""x-2""'], strip_quotes) == ["abc", "abc", "x-2"]
    assert _one(spark, ["a/b/c.txt", "c.txt", "dir/"], base_name) == ["c.txt", "c.txt", ""]


def test_glob_is_case_sensitive_and_literal(spark):
    pattern = glob_to_regex("*.xlsx")
    names = ["a.xlsx", "a.XLSX", "axlsx", ".xlsx", "a.xlsx.bak", "sp ace.xlsx", "a(1).xlsx"]
    got = _one(spark, names, lambda c: c.rlike(pattern))
    assert got == [True, False, False, True, False, True, True]
    one = glob_to_regex("f?.csv")
    assert _one(spark, ["f1.csv", "f12.csv", "f.csv"], lambda c: c.rlike(one)) == [True, False, False]
