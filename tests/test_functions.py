"""Column builders on small hand-made rows, odd values included."""

import pytest
from pyspark.sql import functions as F

from wagescope.functions import classify, text

# Titles with the IT flag, role family and seniority they must get.
TITLES = [
    ("Senior Data Engineer", True, "Data Engineering", "Senior"),
    ("Junior Data Analyst", True, "Data Analytics", "Junior"),
    ("Data Scientist", True, "Data Science", "Mid"),
    ("Junior ML Engineer", True, "ML / AI Engineering", "Junior"),
    ("Senior Lead Data Engineer", True, "Data Engineering", "Staff / Lead"),
    ("DÁTOVÝ ANALYTIK", True, "Data Analytics", "Mid"),
    ("Správca databáz", True, "Database Administration", "Mid"),
    ("Dátový inžinier", False, "Data Engineering", "Mid"),
    ("Dátový inžinier (database)", True, "Database Administration", "Mid"),
    ("Oracle DBA", False, "Database Administration", "Mid"),
    ("Power BI Consultant", False, "Data Analytics", "Mid"),
    ("Java Developer", True, "Other", "Mid"),
    ("Technik osvetlenia", True, "Data Engineering", "Mid"),
    ("International Data Analyst", True, "Data Analytics", "Junior"),
    ("Vedúci analytik", True, "Data Analytics", "Staff / Lead"),
    ("Feedback Analyst", True, "Database Administration", "Mid"),
    (None, False, "Other", "Mid"),
]

# Pay texts with period, minimum and maximum.
PAY = [
    ("2 500 - 3 500 EUR/mesiac", "monthly", 2500, 3500),
    ("Od 1 800 EUR/mesiac", "monthly", 1800, None),
    ("Do 3 000 EUR/mesiac", "monthly", 3000, None),
    ("7,50 EUR/hod.", "hourly", 7, None),
    ("20 - 30 EUR/hod.", "hourly", 20, 30),
    ("1 200,50 - 1 500,90 EUR/mesiac", "monthly", 1200, 1500),
    ("60 000 CZK/mesiac", None, 60000, None),
    ("2 000 \u2013 3 000 EUR/mesiac", "monthly", 2000, None),
    ("2\u00a0500 EUR/mesiac", "monthly", 2, None),  # no-break space
    ("Dohodou", None, None, None),
    ("2 500 eur/mesiac", None, 2500, None),
    ("99999999999999999999 EUR/mesiac", "monthly", None, None),
    (None, None, None, None),
]

LOCATIONS = [
    ("Bratislava, Slovensko", False, "Bratislava"),
    ("Práca z domu", True, "Práca z domu"),
    ("Košice , Home Office", True, "Košice"),
    ("Remote", False, "Remote"),
    ("HOME OFFICE", True, "HOME OFFICE"),
    (" Žilina , Slovensko", False, "Žilina"),
    ("", False, ""),
    (None, False, None),
]


def test_title_rules(spark):
    df = spark.createDataFrame([(t[0],) for t in TITLES], "title string")
    out = df.select(
        "title",
        classify.is_it_job("title").alias("it"),
        classify.role_family("title").alias("role"),
        classify.seniority_from_title("title").alias("sen"),
    ).collect()
    got = {r.title: (r.it, r.role, r.sen) for r in out}
    for title, it, role, sen in TITLES:
        assert got[title] == (it, role, sen), title


def test_upper_casing_changes_nothing(spark):
    df = spark.createDataFrame([(t[0],) for t in TITLES if t[0]], "title string")
    up = df.select(F.upper("title").alias("title"))
    cols = lambda d: d.select(classify.is_it_job("title"), classify.role_family("title"),
                              classify.seniority_from_title("title")).collect()
    assert cols(df) == cols(up)


def test_pay_text(spark):
    df = spark.createDataFrame([(p[0],) for p in PAY], "t string")
    out = df.select("t", text.salary_period("t").alias("p"), text.salary_min("t").alias("lo"),
                    text.salary_max("t").alias("hi")).collect()
    got = {r.t: (r.p, r.lo, r.hi) for r in out}
    for t, p, lo, hi in PAY:
        assert got[t] == (p, lo, hi), t


def test_locations(spark):
    df = spark.createDataFrame([(x[0],) for x in LOCATIONS], "loc string")
    out = df.select("loc", text.remote_flag("loc").alias("r"), text.location_city("loc").alias("c")).collect()
    got = {r.loc: (r.r, r.c) for r in out}
    for loc, remote, city in LOCATIONS:
        assert got[loc] == (remote, city), loc


@pytest.mark.parametrize(
    "years,code,tier",
    [(2.9, "EN", "Junior"), (3.0, "MI", "Mid"), (5.9, "MI", "Mid"), (6.0, "SE", "Senior"),
     (9.9, "SE", "Senior"), (10.0, "EX", "Staff / Lead"), (-1.0, "EN", "Junior"), (55.0, "EX", "Staff / Lead"),
     (float("nan"), None, "Unknown"), (None, None, "Unknown")],
)
def test_experience(spark, years, code, tier):
    df = spark.createDataFrame([(years,)], "y double")
    r = df.select(classify.experience_code("y").alias("c")).select(
        "c", classify.tier_from_code("c").alias("t")).first()
    assert (r.c, r.t) == (code, tier)


def test_country_and_keys(spark):
    df = spark.createDataFrame(
        [("Republic of Moldova",), ("United Kingdom of Great Britain and Northern Ireland",), ("germany",), (None,)],
        "c string")
    out = [r[0] for r in df.select(text.normalize_country("c")).collect()]
    assert out == ["Moldova", "United Kingdom", "germany", None]
    keys = spark.createDataFrame([("007",), ("7",)], "k string").select(text.surrogate_key("k")).collect()
    assert keys[0][0] != keys[1][0]
    assert keys[1][0] == "8f14e45fceea167a5a36dedd4bea2543"


def test_utc_calendar_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1735689600 * 10**6 + 1,)], "m long").select(F.timestamp_micros("m").alias("ts"))
        r = df.select(text.utc_date("ts").alias("d"), text.utc_year("ts").alias("y")).first()
        assert (str(r.d), r.y) == ("2025-01-01", 2025)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_pay_normalisation_never_overflows(spark):
    from wagescope.functions import pay

    df = spark.createDataFrame([(900_000_000_000_000_000, "hourly"), (20, "hourly"), (2500, "monthly"), (7, None)],
                               "a long, p string")
    out = df.select(pay.monthly_pay("a", "p").alias("m"), pay.yearly_pay("a", "p").alias("y"),
                    pay.convert_currency(pay.yearly_pay_exact("a", "p"), F.lit(1.1126)).alias("usd")).collect()
    assert [(r.m, r.y, r.usd) for r in out] == [
        (None, None, None), (3200.0, 38400.0, 42724.0), (2500.0, 30000.0, 33378.0), (None, None, None)]
