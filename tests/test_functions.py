import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions import (
    clean_person_name,
    clean_phone,
    clean_postal_code,
    normalize_email,
    normalize_key,
    parse_day_first_date,
    round_half_up,
    to_decimal,
)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_name_cleaning(spark):
    cases = {
        "Ola7f Brandt": ("Ola f Brandt", "CLEANED"),
        "  Wren   Castellano ": ("Wren Castellano", "CLEANED"),
        "Noor (ext) - Vance": ("Noor ext-Vance", "CLEANED"),
        "123": ("Unknown", "CLEANED"),
        "  Ann Lee ": ("Ann Lee", "VALID"),
        "José Lor": ("Jos Lor", "CLEANED"),
        "Ann Lee": ("Ann Lee", "CLEANED"),
        "Mary - Jo": ("Mary-Jo", "CLEANED"),
        "O'Neil": ("O'Neil", "VALID"),
        "Unknown": ("Unknown", "VALID"),
        "": ("Unknown", "MISSING"),
        "   ": ("Unknown", "MISSING"),
        None: ("Unknown", "MISSING"),
    }
    raw, name, flag = clean_person_name("v")
    rows = one_column(spark, list(cases)).select("v", name.alias("n"), flag.alias("f")).collect()
    assert {r["v"]: (r["n"], r["f"]) for r in rows} == cases


def test_postal_codes(spark):
    cases = {"2108": "02108", "2108.0": "02108", "12345.0": "12345", "123456": "123456", "AB1 2CD": "AB1 2CD",
             "12345-6789": "12345-6789", "": "", None: None, " 7.0 ": "00007"}
    rows = one_column(spark, list(cases)).select("v", clean_postal_code("v").alias("p")).collect()
    assert {r["v"]: r["p"] for r in rows} == cases


def test_email_and_phone(spark):
    emails = {"Ada.Bar1@Example.COM": ("ada.bar1@example.com", "VALID"), "a at b.com": ("a at b.com", "INVALID"),
              "a@@b.com": ("a@@b.com", "INVALID"), "a@b": ("a@b", "INVALID"), None: (None, "INVALID"),
              " X@Y.Z ": ("x@y.z", "VALID"), "a@.b": ("a@.b", "INVALID")}
    email, eflag = normalize_email("v")
    rows = one_column(spark, list(emails)).select("v", email.alias("e"), eflag.alias("f")).collect()
    assert {r["v"]: (r["e"], r["f"]) for r in rows} == emails
    phones = {"#ERROR!": (None, "INVALID"), "": (None, "INVALID"), None: (None, "INVALID"),
              "n/a": ("n/a", "VALID"), " (555) 123-4567 ext. 9 ": ("(555) 123-4567 ext. 9", "VALID"),
              "#error!": ("#error!", "VALID")}
    phone, pflag = clean_phone("v")
    rows = one_column(spark, list(phones)).select("v", phone.alias("p"), pflag.alias("f")).collect()
    assert {r["v"]: (r["p"], r["f"]) for r in rows} == phones


def test_keys_trim_spaces_only(spark):
    cases = {" ab-000000001 ": "AB-000000001", "AB-1\t": "AB-1\t", "   ": "", None: None, " x": " X"}
    rows = one_column(spark, list(cases)).select("v", normalize_key("v").alias("k")).collect()
    assert {r["v"]: r["k"] for r in rows} == cases


def test_day_first_dates(spark):
    cases = {"5/3/2016": dt.date(2016, 3, 5), "1/2/2017": dt.date(2017, 2, 1), " 29/2/2016 ": dt.date(2016, 2, 29),
             "29/2/2017": None, "31/15/2017": None, "2016-03-05": None, "5/3/16": None, "6/17/2014": None,
             "n/a": None, "": None, None: None, "05/03/2016": dt.date(2016, 3, 5), "5/3/20166": None}
    rows = one_column(spark, list(cases)).select("v", parse_day_first_date("v").alias("d")).collect()
    assert {r["v"]: r["d"] for r in rows} == cases


def test_money_rounding(spark):
    df = one_column(spark, ["10.235", "1.00495", "-14.92", "-1.9058", "abc", None, "1e400"])
    rows = df.select("v", round_half_up(to_decimal("v", 18, 4), 2).alias("p")).collect()
    got = {r["v"]: r["p"] for r in rows}
    assert got["10.235"] == Decimal("10.24")
    assert got["1.00495"] == Decimal("1.01")
    assert got["-14.92"] == Decimal("-14.92")
    assert got["-1.9058"] == Decimal("-1.91")
    assert got["abc"] is None and got[None] is None and got["1e400"] is None
    assert df.select(to_decimal(F.lit("1.004"), 5, 2).alias("d")).first()["d"] == Decimal("1.00")


def test_a_final_line_break_is_part_of_the_value(spark):
    df = one_column(spark, ["kim@site.example\n", "kim@site.example", "381\n", "381", "381.0\n"])
    email, flag = normalize_email("v")
    assert [r[0] for r in df.select(flag).collect()] == ["INVALID", "VALID", "INVALID", "INVALID", "INVALID"]
    assert [r[0] for r in df.select(clean_postal_code("v")).collect()][2:] == ["381\n", "00381", "381.0\n"]
