"""Streaming jobs on small made-up arrivals, stopped and restarted.

All postings, skill lists, searches and archives here are made up for the tests.
"""

import io
import tempfile
import time
import zipfile


from hirescope.operators.versions import latest_versions
from hirescope.schema import POSTINGS_SCHEMA, SKILL_LISTS_SCHEMA
from hirescope.streaming import archives as archive_stream
from hirescope.streaming import jobs
from tests.conftest import assert_same_rows


def posting(link, time_text, title="Data Engineer", company="Acme"):
    return (link, time_text, "t", "t", "f", title, company, "X", "2024-01-15", "X", "Y", "Z", "Associate", "Onsite")


def land(spark, rows, schema, folder, i):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    time.sleep(0.02)


def test_postings_upsert_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="run-")
    src = f"{work}/src"
    files = [
        [posting("a", "2024-01-20 10:00:00+00"), posting("b", "2024-01-20 11:00:00+00")],
        [posting("a", "2024-01-21 10:00:00+00", company="Acme 2"), posting(None, "2024-01-21 10:00:00+00")],
        # a late, older version of "a" must not replace the newer one
        [posting("a", "2024-01-19 09:00:00+00", company="Old"), posting("c", "junk")],
        [posting("b", "2024-01-20 11:00:00+00", company="Zeta"), posting("c", "2024-01-18 00:00:00Z")],
    ]
    for i, rows in enumerate(files[:2]):
        land(spark, rows, POSTINGS_SCHEMA, src, i)
    table, ckpt = f"{work}/table", f"{work}/ckpt"
    jobs.postings_upsert_stream(spark, f"{src}/*", table, ckpt)
    for i, rows in enumerate(files[2:], start=2):
        land(spark, rows, POSTINGS_SCHEMA, src, i)
    jobs.postings_upsert_stream(spark, f"{src}/*", table, ckpt)
    jobs.postings_upsert_stream(spark, f"{src}/*", table, ckpt)
    expected = latest_versions(spark.createDataFrame([r for f in files for r in f], POSTINGS_SCHEMA))
    got = jobs.read_current_postings(spark, table)
    assert_same_rows(got.collect(), expected.collect())
    assert {r.job_link: r.company for r in got.collect()} == {"a": "Acme 2", "b": "Zeta", "c": "Acme"}


def test_skill_counts_and_hours_survive_restart(spark):
    work = tempfile.mkdtemp(prefix="run-")
    lists = [[("a", "SQL, Go"), ("b", None)], [("c", "SQL,,SQL")], [("a", "SQL, Go")]]
    for i, rows in enumerate(lists[:2]):
        land(spark, rows, SKILL_LISTS_SCHEMA, f"{work}/lists", i)
    jobs.skill_counts_stream(spark, f"{work}/lists/*", f"{work}/counts", f"{work}/ck1")
    land(spark, lists[2], SKILL_LISTS_SCHEMA, f"{work}/lists", 2)
    jobs.skill_counts_stream(spark, f"{work}/lists/*", f"{work}/counts", f"{work}/ck1")
    got = {r.skill: r.skill_count for r in jobs.read_skill_counts(spark, f"{work}/counts").collect()}
    assert got == {"SQL": 4, " Go": 2, "": 1}

    hours = [[posting("a", "2024-01-21 10:15:00+00"), posting("b", "not-a-time")],
             [posting("c", "2024-01-21 11:59:59Z")],
             [posting("d", "2024-01-21 05:30:00-05")]]  # late: lands in the 10:00 hour
    for i, rows in enumerate(hours):
        land(spark, rows, POSTINGS_SCHEMA, f"{work}/posts", i)
        jobs.hourly_postings_stream(spark, f"{work}/posts/*", f"{work}/hours", f"{work}/ck2")
    got = sorted((str(r.window_start), r.job_count) for r in jobs.read_hourly(spark, f"{work}/hours").collect())
    assert got == [("2024-01-21 10:00:00", 2), ("2024-01-21 11:00:00", 1)]


def test_search_answers_once_per_id(spark):
    work = tempfile.mkdtemp(prefix="run-")
    wide = spark.createDataFrame(
        [("Data Engineer", "SQL, Go"), ("Senior Data Engineer", "Go"), ("Nurse", "Care")],
        "job_title string, job_skills string")
    rows = [[(1, None, "Data Engineer", ""), (2, None, "Nurse", ""), (2, None, "Nurse", "")],
            [(1, None, "Data Engineer", ""), (3, None, None, ""), (4, None, "Pilot", "")]]
    schema = "search_id long, searched_at timestamp, title_text string, company_choice string"
    for i, batch in enumerate(rows):
        land(spark, batch, schema, f"{work}/s", i)
        jobs.search_answers_stream(spark, f"{work}/s/*", wide, f"{work}/answers", f"{work}/ck", f"{work}/agg")
    got = sorted(tuple(r) for r in jobs.read_answers(spark, f"{work}/answers").collect())
    assert got == [(1, "Data Engineer", 2, " Go"), (2, "Nurse", 1, "Care"), (3, None, 0, None), (4, "Pilot", 0, None)]


def zipped(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members:
            z.writestr(name, text)
    return buf.getvalue()


def test_archive_stream_loads_each_archive_once(spark):
    work = tempfile.mkdtemp(prefix="run-")
    header = ",".join(c for c in POSTINGS_SCHEMA.fieldNames())
    def export(link):
        post = header + "\n" + ",".join([link, "2024-01-21 07:00:00+00", "t", "t", "f", "Data Engineer", "Acme",
                                         "X", "2024-01-15", "X", "Y", "Z", "Associate", "Onsite"]) + "\n"
        return zipped([("job_postings.csv", post), ("job_skills.csv", f"job_link,job_skills\n{link},SQL\n"),
                       ("job_summary.csv", f"job_link,job_summary\n{link},text\n"), ("../x.csv", "no")])
    schema = "path string, modification_time timestamp, length long, content binary"
    one, two = export("j1"), export("j2")
    land(spark, [("a.zip", None, len(one), one)], schema, f"{work}/exports", 0)
    archive_stream.archive_ingest_stream(spark, f"{work}/exports/*", f"{work}/out", f"{work}/ck")
    # the second delivery repeats a.zip, which must not load again
    land(spark, [("a.zip", None, len(one), one), ("b.zip", None, len(two), two)], schema, f"{work}/exports", 1)
    archive_stream.archive_ingest_stream(spark, f"{work}/exports/*", f"{work}/out", f"{work}/ck")
    got = sorted(r.job_link for r in archive_stream.read_loaded_wide(spark, f"{work}/out").collect())
    assert got == ["j1", "j2"]


def test_postings_stream_replays_a_failed_batch(spark, monkeypatch):
    """A merge that fails after writing is replayed on restart with the same result."""
    work = tempfile.mkdtemp(prefix="run-")
    src = f"{work}/src"
    files = [[posting("a", "2024-01-20 10:00:00+00"), posting("b", "2024-01-20 11:00:00+00")],
             [posting("a", "2024-01-21 10:00:00+00", company="Acme 2"), posting("c", "2024-01-21 12:00:00Z")],
             [posting("b", "2024-01-19 11:00:00+00", company="Old")]]
    for i, rows in enumerate(files):
        land(spark, rows, POSTINGS_SCHEMA, src, i)
    real = jobs.upsert_postings
    calls = {"n": 0}

    def crash_after_second_merge(*batch):
        out = real(*batch)
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("simulated executor loss after the merge wrote its rows")
        return out

    monkeypatch.setattr(jobs, "upsert_postings", crash_after_second_merge)
    table, ckpt = f"{work}/table", f"{work}/ckpt"
    failed = False
    try:
        jobs.postings_upsert_stream(spark, f"{src}/*", table, ckpt)
    except Exception:
        failed = True
    assert failed and calls["n"] == 2
    monkeypatch.setattr(jobs, "upsert_postings", real)
    jobs.postings_upsert_stream(spark, f"{src}/*", table, ckpt)
    expected = latest_versions(spark.createDataFrame([r for f in files for r in f], POSTINGS_SCHEMA))
    assert_same_rows(jobs.read_current_postings(spark, table).collect(), expected.collect())
