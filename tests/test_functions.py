"""Column functions on small hand-made rows, including odd ones."""

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from camadas.functions.dates import parse_day_first, parse_day_first_strict, parse_month_first, utc_date, utc_hour, utc_weekday
from camadas.functions.identity import cpf_digits, cpf_status, email_domain, phone_digits
from camadas.functions.text import name_key, plain_key, strip_accents
from camadas.operators.projection import fill_null_cast_int


def _one(spark, value, expr, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first().r


def test_name_key_ignores_case_spacing_and_accent_form(spark):
    composed = "  Dra.   Débora  Gonçalves "
    decomposed = unicodedata.normalize("NFD", composed).upper()
    rows = spark.createDataFrame([(composed,), (decomposed,), (None,)], "v string")
    keys = [r.k for r in rows.select(name_key(F.col("v")).alias("k")).collect()]
    assert keys == ["dra. débora gonçalves", "dra. débora gonçalves", None]


def test_strip_accents_handles_both_forms(spark):
    nfd = unicodedata.normalize("NFD", "Híbrido São")
    assert _one(spark, nfd, strip_accents) == "Hibrido Sao"
    assert _one(spark, "HÍBRIDO Ç", strip_accents) == "HIBRIDO C"
    assert _one(spark, "  Híbrido ", plain_key) == "hibrido"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("05/03/2024", dt.date(2024, 3, 5)),
        ("5/3/2024", dt.date(2024, 3, 5)),
        (" 05/03/2024 ", dt.date(2024, 3, 5)),
        ("29/02/2024", dt.date(2024, 2, 29)),
        (None, None),
        ("31/02/2024", None),
        ("2024-03-05", None),
        ("05/03/2024 10:00", None),
        ("", None),
        ("5/3/24", None),
    ],
)
def test_day_first_lenient(spark, text, expected):
    assert _one(spark, text, parse_day_first) == expected


def test_day_first_strict_fails_on_bad_text(spark):
    assert _one(spark, "5/3/2024", parse_day_first_strict) == dt.date(2024, 3, 5)
    assert _one(spark, None, parse_day_first_strict) is None
    with pytest.raises(Exception, match="unreadable"):
        _one(spark, "31/02/2024", parse_day_first_strict)


def test_month_first(spark):
    assert _one(spark, "07/16/2019", parse_month_first) == dt.date(2019, 7, 16)
    assert _one(spark, "16/07/2019", parse_month_first) is None


def test_utc_parts_ignore_session_zone(spark):
    ts = dt.datetime(2024, 3, 3, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        r = df.select(utc_date(F.col("t")).alias("d"), utc_hour(F.col("t")).alias("h"), utc_weekday(F.col("t")).alias("w")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (r.d, r.h, r.w) == (dt.date(2024, 3, 3), 23, 7)


@pytest.mark.parametrize(
    "cpf,digits,status",
    [
        ("529.982.247-25", "52998224725", "valid"),
        ("52998224725", "52998224725", "valid"),
        ("529.982.247-24", "52998224724", "invalid"),
        ("111.111.111-11", "11111111111", "invalid"),
        ("1325", None, "malformed"),
        ("abc", None, "malformed"),
        ("   ", None, "missing"),
        (None, None, "missing"),
    ],
)
def test_cpf(spark, cpf, digits, status):
    assert _one(spark, cpf, cpf_digits) == digits
    assert _one(spark, cpf, cpf_status) == status


def test_cpf_pads_lost_leading_zeros(spark):
    assert _one(spark, "1325-00", cpf_digits) is None
    assert _one(spark, "000001325", cpf_digits) == "00000001325"


@pytest.mark.parametrize(
    "email,domain",
    [(" Ana@Example.COM ", "example.com"), ("ana.example.com", "(invalid)"), ("a@b@c", "(invalid)"),
     ("a b@c.d", "(invalid)"), ("", "(missing)"), (None, "(missing)")],
)
def test_email_domain(spark, email, domain):
    assert _one(spark, email, email_domain) == domain


def test_phone_digits(spark):
    assert _one(spark, "+55 (47) 9 1234-5678", phone_digits) == "5547912345678"


def test_fill_null_cast_int(spark):
    nums = spark.createDataFrame([(None,), (float("nan"),), (2.7,), (-2.7,)], "q double")
    assert [r.q for r in fill_null_cast_int(nums, "q").collect()] == [0, 0, 2, -2]
    text = spark.createDataFrame([("2.0",), (None,), (" 3 ",)], "q string")
    assert [r.q for r in fill_null_cast_int(text, "q").collect()] == [2, 0, 3]
    with pytest.raises(Exception, match="not a number"):
        fill_null_cast_int(spark.createDataFrame([("abc",)], "q string"), "q").collect()
