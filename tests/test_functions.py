"""Date arithmetic, text dates and banding rules on both sides of each threshold."""

import datetime as dt

from pyspark.sql import functions as F

from cohortflow.functions import codes, dates


def _one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_boundary_differences(spark):
    a, b = "2018-12-31", "2019-01-01"
    assert _one(spark, dates.days_between(a, b)) == 1
    assert _one(spark, dates.months_between_boundaries(a, b)) == 1
    assert _one(spark, dates.years_between_boundaries(a, b)) == 1
    assert _one(spark, dates.months_between_boundaries("2019-01-31", "2019-01-01")) == 0


def test_fiscal_year_and_quarter(spark):
    cases = {"2019-09-20": (2019, 4), "2019-09-21": (2020, 1), "2019-12-20": (2020, 1),
             "2019-12-21": (2020, 2), "2020-03-21": (2020, 3), "2020-06-21": (2020, 4),
             "2020-02-29": (2020, 2)}
    for d, (fy, q) in cases.items():
        assert _one(spark, dates.fiscal_year(d)) == fy, d
        assert _one(spark, dates.fiscal_quarter(d)) == q, d


def test_month_shift_clamps(spark):
    assert _one(spark, dates.shift("2020-01-31", "months", 1)) == dt.date(2020, 2, 29)


def test_text_dates(spark):
    cases = {"05-Mar-19 00:00:00": dt.date(2019, 3, 5), "05/03/2019": dt.date(2019, 3, 5),
             "5-MAR-2019": dt.date(2019, 3, 5), "05/03/2019 00:00:00": dt.date(2019, 3, 5),
             "09-May-20": None, "31-Apr-19": None, "": None, None: None, "13-Jun-08": None,
             "1-jan-13": dt.date(2013, 1, 1), "garbage": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", dates.parse_text_date(F.col("t")).alias("d")).collect()}
    assert got == cases


def test_bands(spark):
    df = spark.createDataFrame([(x,) for x in [None, -1, 0, 4, 14, 15, 49, 50, 51]], "a int")
    got = {r["a"]: (r["b"], r["g"]) for r in df.select(
        "a", codes.age_band_years(F.col("a")).alias("b"), codes.age_group(F.col("a")).alias("g")).collect()}
    assert got[None] == (None, "Adults") and got[-1] == (None, "Peds")
    assert got[0] == ("0-4", "Peds") and got[14] == ("10-14", "Peds") and got[15] == ("15-19", "Adults")
    assert got[49] == ("45-49", "Adults") and got[50] == (None, "Adults") and got[51] == ("50+", "Adults")


def test_age_band_months(spark):
    e = "2019-12-21"
    cases = {"2019-12-01": "0-11 mths", "2019-01-31": "0-11 mths", "2018-12-01": "1-4",
             "2014-12-01": "5-9", "1980-01-01": "35-39", "1979-12-01": "40+", "2020-01-01": None}
    df = spark.createDataFrame([(dt.date.fromisoformat(k),) for k in cases], "b date")
    got = {str(r["b"]): r["v"] for r in df.select("b", codes.age_band_months(F.col("b"), e).alias("v")).collect()}
    assert got == cases


def test_severity_and_classes(spark):
    df = spark.createDataFrame([(x,) for x in [None, 199.0, 200.0, 349.0, 349.5, 350.0, 499.0, 500.0]], "r double")
    got = [r["s"] for r in df.select(codes.cd4_severity(F.col("r")).alias("s")).collect()]
    assert got == [None, "Severe", "Advanced", "Advanced", None, "Mild", "Mild", "Not significant"]
    df = spark.createDataFrame([(x,) for x in [None, 20, 21, 35, 36, 83, 97, 173, 187, 188]], "d int")
    got = [r["c"] for r in df.select(codes.dispensing_class(F.col("d")).alias("c")).collect()]
    assert got == ["Other", "Other", "1M", "1M", "Other", "3M", "3M", "6M", "6M", "Other"]


def test_folding(spark):
    # decomposed accent: 'e' followed by a combining acute accent
    names = ["Montézia", "MONTEZIA", " montézia ", "Montézia"]
    df = spark.createDataFrame([(n,) for n in names], "p string")
    assert {r["f"] for r in df.select(codes.folded(F.col("p")).alias("f")).collect()} == {"MONTEZIA"}


def test_time_on_art_band(spark):
    e = "2019-12-21"
    cases = {"2019-01-01": "<1", "2018-12-31": "1-2", "2016-06-01": "3-4", "2014-01-01": None,
             "2013-12-31": ">5", None: None}
    df = spark.createDataFrame([(dt.date.fromisoformat(k) if k else None,) for k in cases], "s date")
    got = {str(r["s"]) if r["s"] else None: r["b"]
           for r in df.select("s", codes.time_on_art_band(F.col("s"), e).alias("b")).collect()}
    assert got == cases
