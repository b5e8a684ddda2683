"""Column layouts of the raw job tables and of the wide serving table.

Every raw and serving column is a nullable string: values are kept exactly as
scraped, and types are derived in queries, never at load time.
"""

from pyspark.sql.types import StringType, StructField, StructType

# Raw postings export, in file order.
POSTING_COLUMNS = [
    "job_link", "last_processed_time", "got_summary", "got_ner", "is_being_worked",
    "job_title", "company", "job_location", "first_seen", "search_city",
    "search_country", "search_position", "job_level", "job_type",
]
SKILL_LIST_COLUMNS = ["job_link", "job_skills"]
SUMMARY_COLUMNS = ["job_link", "job_summary"]

# Wide serving table: postings without the work-in-progress flag, then the
# derived processing day, the skill list and the advert summary.
WIDE_COLUMNS = [c for c in POSTING_COLUMNS if c != "is_being_worked"] + [
    "last_processed_day", "job_skills", "job_summary",
]

# Detail columns shown for one company's postings.
DETAIL_COLUMNS = ["job_title", "job_location", "job_level", "job_type", "last_processed_day", "job_skills"]


def string_schema(columns) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


POSTINGS_SCHEMA = string_schema(POSTING_COLUMNS)
SKILL_LISTS_SCHEMA = string_schema(SKILL_LIST_COLUMNS)
SUMMARIES_SCHEMA = string_schema(SUMMARY_COLUMNS)
WIDE_SCHEMA = string_schema(WIDE_COLUMNS)
