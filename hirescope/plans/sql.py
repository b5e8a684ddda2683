"""DuckDB statements that state, independently of Spark, what jobs return.

They run over the raw tables registered as views under their own names and
are used by the test-suite as expected results.  Shared fragments are kept
here; each job module holds its own statement next to its code.
"""

# Processing day of a raw time text (UTC), NULL when the text is no instant.
DAY_OF_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}(:?\\d{{2}})?)?') "
    "THEN strftime(timezone('UTC', TRY_CAST(CASE WHEN regexp_matches({c}, '(Z|[+-]\\d{{2}}(:?\\d{{2}})?)$') "
    "THEN {c} ELSE {c} || '+00' END AS TIMESTAMPTZ)), '%Y-%m-%d') END"
)

# Instant of a raw time text as a UTC TIMESTAMP, NULL when the text is no instant.
INSTANT_OF_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}(:?\\d{{2}})?)?') "
    "THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches({c}, '(Z|[+-]\\d{{2}}(:?\\d{{2}})?)$') "
    "THEN {c} ELSE {c} || '+00' END AS TIMESTAMPTZ)) END"
)

# The wide table: postings joined with skill lists and summaries on job_link.
WIDE_TABLE_SQL = (
    "SELECT p.job_link, p.last_processed_time, p.got_summary, p.got_ner, p.job_title, p.company, "
    "p.job_location, p.first_seen, p.search_city, p.search_country, p.search_position, p.job_level, "
    "p.job_type, " + DAY_OF_TIME_SQL.format(c="p.last_processed_time") + " AS last_processed_day, "
    "s.job_skills, m.job_summary "
    "FROM job_postings p JOIN job_skill_lists s ON p.job_link = s.job_link "
    "JOIN job_summaries m ON p.job_link = m.job_link"
)


def with_wide(body: str) -> str:
    """Prefix a statement with the wide table as CTE ``W``."""
    return f"WITH W AS ({WIDE_TABLE_SQL}) {body}"


def like_contains(text: str) -> str:
    """DuckDB LIKE literal for containment of ``text`` (no escape character)."""
    return "'%" + text.replace("'", "''") + "%'"
