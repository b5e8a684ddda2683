"""The title-search and processing-day rules against plain-Python versions.

Cases are generated with a fixed seed (made up for these tests), including
wildcards, backslashes, quotes, non-ASCII letters, impossible dates and
zone variants; each test runs all cases in one Spark job.
"""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from hirescope.functions import processing_day, title_matches
from hirescope.functions.text import contains_pattern_col

ALPHABET = ["a", "b", "A", " ", "%", "_", "\\", "'", '"', "é", "–", " ", "x"]


def like_contains(title, text):
    if title is None or text is None:
        return False
    body = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in text)
    return re.fullmatch(".*" + body + ".*", title, re.S) is not None


def test_title_search_matches_regex_version(spark):
    rng = random.Random(42)
    titles = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 8))) for _ in range(60)] + [None]
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 3))) for _ in range(40)]
    pairs = [(t, s) for t in titles for s in texts]
    df = spark.createDataFrame(pairs, "job_title string, title_text string")
    got = df.select("job_title", "title_text",
                    F.coalesce(F.like(F.col("job_title"), contains_pattern_col("title_text")), F.lit(False))
                    .alias("m")).collect()
    for r in got:
        assert r.m == like_contains(r.job_title, r.title_text), (r.job_title, r.title_text)
    for text in texts[:10]:
        hits = {r.job_title for r in df.where(title_matches("job_title", text)).select("job_title").collect()}
        assert hits == {t for t in titles if like_contains(t, text)}


def python_day(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}(?::?\d{2})?)?", text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    try:
        # Shift by one 400-year Gregorian cycle so year 0000 is representable.
        local = dt.datetime(y + 400, mo, d, h, mi, s)
    except ValueError:
        return None
    zone = m.group(8) or "Z"
    offset = dt.timedelta(0)
    if zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        digits = zone[1:].replace(":", "")
        offset = sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
    day = (local - offset).date()
    return f"{day.year - 400:04d}-{day.month:02d}-{day.day:02d}"


def test_processing_day_matches_python_version(spark):
    rng = random.Random(7)
    cases = [None, "", "not-a-time", "1705800000", "2024-01-21", "Jan 21 2024"]
    for _ in range(400):
        y = rng.choice(["2024", "2023", "1999", "0000"])
        mo = rng.choice(["01", "02", "12", "13", "00"])
        d = rng.choice(["01", "21", "29", "30", "31", "32"])
        h = rng.choice(["00", "05", "23", "24"])
        mi = rng.choice(["00", "30", "59", "60"])
        s = rng.choice(["00", "29", "59"])
        frac = rng.choice(["", ".1", ".00256", ".123456"])
        sep = rng.choice([" ", "T", "  ", "t"])
        zone = rng.choice(["", "Z", "+00", "-05", "+05:30", "+0530", "-11", "+14", "UTC", "+5"])
        cases.append(f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{zone}")
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = {r.t: r.day for r in df.select("t", processing_day("t").alias("day")).collect()}
    for c in cases:
        assert got[c] == python_day(c), c
