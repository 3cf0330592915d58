"""Edge cases of the column expressions, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradeflow.functions.calendar import week_label
from tradeflow.functions.numeric import exact_sum, percent_text
from tradeflow.functions import parse
from tradeflow.operators.curation import narrow_integral_columns, with_parsed
from tradeflow.specs import PACKAGES
from tradeflow.streaming.state import merge_sums
from tradeflow.functions.text import decode_line, field_count, null_if_token_named, split_fields, trim_text, unquoted_field


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def staged(spark, values, *stages):
    """Rows of ``values`` after each SQL template in turn, as column ``d``."""
    df = one_col(spark, values).withColumnRenamed("v", "d")
    for stage in stages:
        df = df.select(F.expr(stage("d")).alias("d"))
    return df.collect()


def test_split_and_unquote(spark):
    rows = ['a;;b', 'a;', 'x;"q;""r""";z', '"ab" ;e', '"open;x', '', ';', 'a;"open;x;', ';"q";']
    df = one_col(spark, rows).select(split_fields(F.col("v")).alias("f"), field_count(F.col("v"), split_fields(F.col("v"))).alias("n"))
    got = [(list(r.f), r.n) for r in df.collect()]
    assert got[0] == (["a", "", "b"], 3)
    assert got[1] == (["a", ""], 2)
    assert got[2][0][1] == '"q;""r"""' and got[2][1] == 3
    assert got[3][1] == 2
    assert got[4][1] == 1
    assert got[5][1] == 0
    assert got[6] == (["", ""], 2)
    assert got[7] == (["a", '"open;x;'], 2)
    assert got[8] == (["", '"q"', ""], 3)
    un = one_col(spark, ['"q;""r"""', '"ab" ', "plain", '"open;x', '"a"b""c', '"']).select(F.array("v").alias("f"))
    got = [r.u for r in un.select(unquoted_field("f", 0).alias("u")).collect()]
    assert got == ['q;"r"', "ab ", "plain", "open;x", 'ab""c', ""]


def test_very_long_quoted_field(spark):
    long = "x;" * 50_000 + "x"
    df = one_col(spark, [f'a;"{long}";b', f'a;"{long}']).select(split_fields(F.col("v")).alias("f"))
    got = df.select(F.size("f").alias("n"), unquoted_field("f", 1).alias("u")).collect()
    assert [(r.n, r.u == long) for r in got] == [(3, True), (2, True)]


def test_latin1_decoding(spark):
    df = spark.createDataFrame([(bytes([0xD1, 0x41, 0xA0]),)], "b binary")
    assert df.select(decode_line(F.col("b")).alias("t")).first().t == "ÑA\xa0"


def test_null_tokens_and_trim(spark):
    df = one_col(spark, ["NA", " NA", "", "null", "x", "#N/A N/A"]).select(null_if_token_named("v").alias("v"))
    assert [r.v for r in df.collect()] == [None, " NA", None, None, "x", None]
    df = one_col(spark, ["\xa0 12\t", "\x1c7\x85"]).select(trim_text(F.col("v")).alias("v"))
    assert [r.v for r in df.collect()] == ["12", "7"]


def test_compact_date(spark):
    values = ["1042025", "29022024", "29022025", "010420251", "142025", "01011500", "", "31022025", "01011678"]
    got = [r.d for r in staged(spark, values, parse.sql_pad_date, parse.sql_date_digits, parse.sql_date_in_range)]
    assert got == [
        dt.date(2025, 4, 1), dt.date(2024, 2, 29), None, None, None, None, None, None, dt.date(1678, 1, 1)
    ]


def test_identifier(spark):
    values = ["12.7", "-3.9", "1e3", "9007199254740993", "1,5", "1d", "inf", "9" * 20, "1e400", ".5", "12.9999999999999999999", "-0.99999999999999999999", "007", "+8"]
    got = [r.d for r in staged(spark, values, parse.sql_identifier)]
    assert got == [12, -3, 1000, 9007199254740993, None, None, None, None, None, 0, 12, 0, 7, 8]


def test_measures(spark):
    number = (parse.sql_number, parse.sql_finite)
    values = ["1,5", "12.7", "1.234,5", "1d", "0x1p3", "NaN", "inf", None, "-2,25", "1e400"]
    got = [r.d for r in staged(spark, values, lambda c: parse.sql_normalise(c, ","), *number, parse.sql_zero_filled)]
    assert got == [1.5, 12.7, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, -2.25, 0.0]


def test_week_labels(spark):
    days = [dt.date(2024, 12, 30), dt.date(2025, 1, 5), dt.date(2025, 1, 6), dt.date(2025, 4, 6), dt.date(2025, 4, 7)]
    got = [r.w for r in one_col(spark, days, "date").select(week_label(F.col("v")).alias("w")).collect()]
    assert got == ["2024-53", "2025-00", "2025-01", "2025-13", "2025-14"]
    many = [dt.date(1999, 1, 1) + dt.timedelta(days=i) for i in range(0, 4000, 7)] + [dt.date(2262, 4, 11)]
    labels = one_col(spark, many, "date").select("v", week_label(F.col("v")).alias("w")).collect()
    assert all(r.w == r.v.strftime("%Y-%W") for r in labels)


def test_percent_text(spark):
    got = [r.p for r in one_col(spark, [3.125, 2.675, 97.995, 99.996, 100.0], "double").select(percent_text(F.col("v")).alias("p")).collect()]
    assert got == ["3.12%", "2.67%", "98.00%", "100.00%", "100.00%"]


def test_exact_sum_is_order_free(spark):
    values = [0.1] * 10 + [1e15, -1e15]
    a = one_col(spark, values, "double").agg(exact_sum(F.col("v"))).first()[0]
    b = one_col(spark, list(reversed(values)), "double").repartition(3).agg(exact_sum(F.col("v"))).first()[0]
    assert a == b == pytest.approx(1.0)
    huge = one_col(spark, [1e40, 1.0], "double").agg(exact_sum(F.col("v"))).first()[0]
    assert huge == pytest.approx(1e40)
    apart = one_col(spark, [1e40, -1e40, 0.1, 0.2], "double").agg(exact_sum(F.col("v"))).first()[0]
    assert apart == 0.3


def test_narrow_integral_columns(spark):
    from tradeflow.operators.curation import narrow_integral_columns

    df = spark.createDataFrame([(12.0, 1.5), (3.0, 2.0)], "a double, b double")
    out = narrow_integral_columns(df, ["a", "b"])
    assert dict(out.dtypes) == {"a": "bigint", "b": "double"}
    empty = narrow_integral_columns(df.limit(0), ["b"])
    assert dict(empty.dtypes)["b"] == "bigint"


def test_identifiers_lose_no_digit(spark):
    cases = {
        "1.29999999999999999999999e1": 12, "12.7": 12, "1e3": 1000, "-1.5e0": -1, "123e-2": 1, "9e-9": 0, ".5e1": 5, "5.e2": 500,
        "9223372036854775807": 2**63 - 1, "9.223372036854775807e18": 2**63 - 1, "9223372036854775808": None, "1e400": None,
        "0.00000000000000000000012e23": 12, "0e99999999999": 0, "7e-99999999999": 0, "7e99999999999": None, "1e": None, "x": None, "": None,
    }
    got = staged(spark, list(cases), parse.sql_identifier)
    assert dict(zip(cases, [r.d for r in got])) == cases


def test_codes_keep_every_digit(spark):
    cases = {
        "9007199254740993": 9007199254740993, "-9007199254740993.0": -9007199254740993, "9223372036854775806": 2**63 - 2,
        "2.5": 2, "3.5": 4, "1e3": 1000, "1e30": 0, "12a": 0, None: 0,
        "12.0": 12, "12,5": 0, "-1": -1, "9223372036854775808": 0, "-9223372036854775808": -(2**63),
    }
    lines = one_col(spark, list(cases)).select(
        F.lit("01042025").alias("accepted_raw"), F.lit("1").alias("declaration_raw"), F.col("v").alias("count_raw")
    )
    got = {r.count_raw: r.package_count for r in with_parsed(lines, PACKAGES).collect()}
    assert got == cases


def test_whole_numbers_beyond_a_long_stay_doubles(spark):
    table = spark.createDataFrame([(1.0, 2.0, 1.5), (1e30, -3.0, 2.0)], "a double, b double, c double")
    assert [t for _, t in narrow_integral_columns(table, ["a", "b", "c"]).dtypes] == ["double", "bigint", "double"]
    assert narrow_integral_columns(table, ["a", "b"]).count() == 2


def test_one_huge_value_costs_a_running_total_no_digit(spark):
    schema = "week string, exact decimal(38,6), huge double"
    before = spark.createDataFrame([("w", Decimal("0.1"), None), ("x", None, 1e33)], schema)
    delta = spark.createDataFrame([("w", Decimal("0.2"), 1e33), ("x", Decimal("5"), None)], schema)
    got = {r.week: (r.exact, r.huge) for r in merge_sums(before, delta, ["week"], ["exact"], ["huge"]).collect()}
    assert got == {"w": (Decimal("0.3"), 1e33), "x": (Decimal("5"), 1e33)}
