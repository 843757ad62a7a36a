import datetime as dt

from pyspark.sql import functions as F

from feedledger.functions.digests import digest
from feedledger.functions.salary import has_bonus_words, salary_band, salary_estimate
from feedledger.functions.timeparse import parse_feed_timestamp

# Made-up salary texts with the expected estimate, minimum, maximum, mean and bonus flag.
SALARIES = [
    ("$95,000 - $110,000 + $5,000 performance-based bonus", 102500, 95000, 110000, 102500.0, True),
    ("$90,000", 90000, 90000, 90000, 90000.0, False),
    ("$80k - $100k", 90, 80, 100, 90.0, False),
    ("$25.50/hr", 37, 25, 50, 37.5, False),
    ("EUR 60.000", 30, 60, 0, 30.0, False),
    ("Commission only", None, None, None, None, True),
    ("", None, None, None, None, False),
    (None, None, None, None, None, False),
    ("12345678901234567890123", None, None, None, None, False),
    ("٣٠٠٠ riyal", None, None, None, None, False),
]


def test_salary_rules(spark):
    df = spark.createDataFrame([(s[0],) for s in SALARIES], "salary string")
    lo, hi, mean = salary_band(F.col("salary"))
    got = df.select("salary", salary_estimate(F.col("salary")).alias("e"), lo.alias("lo"), hi.alias("hi"),
                    mean.alias("m"), has_bonus_words(F.col("salary")).alias("b")).collect()
    by = {r.salary: r for r in got}
    for s, est, mn, mx, mean_v, bonus in SALARIES:
        r = by[s]
        assert (r.e, r.lo, r.hi, r.m, r.b) == (est, mn, mx, mean_v, bonus), s


def test_timestamp_spellings(spark):
    cases = [
        ("2026-05-03T14:22:10", dt.datetime(2026, 5, 3, 14, 22, 10)),
        ("2026-05-03 14:22:10", dt.datetime(2026, 5, 3, 14, 22, 10)),
        ("2026-02-30T10:00:00", None), ("13/05/2026 10:00", None), ("N/A", None), ("", None),
        ("yesterday", None), ("2026-05-03T14:22:60", None), ("2026-05-03T24:00:00", None), (None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = dict((r.t, r.p) for r in df.select("t", parse_feed_timestamp(F.col("t")).alias("p")).collect())
    for text, want in cases:
        assert got[text] == want, text


def test_digest_is_null_safe_and_ordered(spark):
    df = spark.createDataFrame(
        [("a", None, None), (None, "a", None), ("a", None, []), ("a", None, [None]), ("a", "", ["x"])],
        "x string, y string, z array<string>")
    ds = [r[0] for r in df.select(digest(df, ["x", "y", "z"])).collect()]
    assert len(set(ds)) == len(ds)
    one = spark.createDataFrame([(1234567890,)], "job_id bigint")
    import hashlib
    assert one.select(digest(one, ["job_id"])).collect()[0][0] == hashlib.md5(b"10:1234567890").hexdigest()


def test_digest_encoding_of_timestamps_and_arrays(spark):
    import hashlib
    df = spark.createDataFrame([(dt.datetime(2026, 5, 3, 14, 22, 10), ["SQL", None, "é"])],
                               "t timestamp_ntz, tags array<string>")
    got = df.select(digest(df, ["t", "tags"])).collect()[0][0]
    text = "26:2026-05-03 14:22:10.000000" + "9:3:SQLN1:é"
    assert got == hashlib.md5(text.encode("utf-8")).hexdigest()


def test_timestamp_literals_ignore_the_session_zone(spark):
    from feedledger.functions.timeparse import ts_lit
    wall = dt.datetime(2026, 3, 8, 2, 30)  # does not exist in New York local time
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(ts_lit(wall).alias("t")).collect()[0]
        df = spark.createDataFrame([(wall,)], "t timestamp_ntz")
        assert row.t == wall and df.where(F.col("t") == ts_lit(wall)).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
