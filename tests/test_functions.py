"""Column functions: name splitting, number cleaning, text cleaning, durations."""

import html

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.functions.json import parse_object
from larkspur.functions.quotes import clean_number, company_name, strip_parens, ticker_symbol, window_end_label
from larkspur.functions.text import html_text, html_unescape, letters_only


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("name, company, ticker", [
    ("Acme Ltd (ACM.X)", "Acme Ltd", "ACM.X"),
    ("Acme (East) Ltd (ACM.X)", "Acme (East) Ltd", "ACM.X"),
    ("Acme", "", ""),
    ("Acme Ltd (ACM.X) ", "", ""),
    ("Zoë & Søn Ltd (ZS.NS)", "Zoë & Søn Ltd", "ZS.NS"),
    (None, None, None),
])
def test_name_split(spark, name, company, ticker):
    assert one(spark, company_name, name) == company
    assert one(spark, ticker_symbol, name) == ticker


@pytest.mark.parametrize("text, number", [
    ("1,234.50", 1234.5), ("1,23,456.75", 123456.75), ("+3.50", 3.5), ("-0.23", -0.23),
    ("N/A", None), ("-", None), ("", None), (None, None), (" 12 ", 12.0),
])
def test_clean_number(spark, text, number):
    assert one(spark, clean_number, text) == number


def test_strip_parens_keeps_sign_and_percent(spark):
    assert one(spark, strip_parens, "(+0.28%)") == "+0.28%"
    assert one(spark, strip_parens, "(-1.5%)") == "-1.5%"


@pytest.mark.parametrize("raw, clean", [
    ("redfox42", "redfox"), ("red_fox.7", "redfox"), ("RedFox1", "RedFox"), ("1234", ""), ("zoë_9", "zo"), (None, None),
])
def test_letters_only(spark, raw, clean):
    assert one(spark, letters_only, raw) == clean


def test_html_text_decodes_and_trims(spark):
    assert one(spark, html_text, "\n   <b>Tata &amp; Sons</b>  \n") == "Tata & Sons"


def test_window_label_has_no_year(spark):
    df = spark.createDataFrame([("2026-03-02 10:00:30",)], "t string").select(
        F.window(F.col("t").cast("timestamp"), "1 minute").alias("w"))
    assert df.select(window_end_label("w")).first()[0] == "Mar-02 10:01"


def test_entities_decode_as_in_html(spark):
    texts = ["a &amp; b", "&lt;x&gt;", "&amp", "&ampx &notit; &notin; &copy2", "&#65;&#x42;&#X43 z", "&#8377;", "&#x1F600;!", "plain",
             "&#150;&#0;&#xD800;&#99999999999;", "&nbsp;x\xa0", "& &; &foo; &#; &#x;", "&eacute;&ThickSpace;&bne;", "", "&&amp;&"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", html_unescape("t").alias("u")).collect()
    assert {r.t: r.u for r in rows} == {t: html.unescape(t).replace("\xa0", " ") for t in texts}


def test_only_one_whole_object_parses(spark):
    schema = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("b", T.ArrayType(T.LongType()))])
    good = {'{"a": 1.5, "b": [2]}': (1.5, [2]), "{'a': 1.5}": (1.5, None), ' {"a": "N/A", "b": [3]}\n': (None, [3]), "{}": (None, None)}
    bad = ['{"a": 1} tail', '{"a": 1}{"a": 2}', '{"a": 1},{"a": 2}', '{"a": 1},', '{"a": 1}]', '{"a": 1, "b": [', '{"a": None}', "", "null", "3", "[]", None]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string").select("t", parse_object(F.col("t"), schema).alias("p")).collect()
    assert {r.t: r.p and tuple(r.p) for r in rows} == good | dict.fromkeys(bad)


@pytest.mark.parametrize("text", ["NaN", "Infinity", "-Infinity", "-", ""])
def test_a_number_that_is_none_is_null(spark, text):
    assert one(spark, clean_number, text) is None
