"""The processing-time rule: which texts are instants, and their UTC day.

Scraped ``last_processed_time`` values are text.  A value is an instant when
it is a date, a space or ``T``, a time with an optional fraction and an
optional zone (``+00``, ``-05``, ``+05:30``, ``Z``; no zone means UTC).
Anything else -- ``not-a-time``, an epoch number, a bare date, an impossible
date -- has no instant and therefore no day.  The rule is evaluated with
built-in expressions only, so it stays inside whole-stage code generation and
does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.text import as_column

# Shape of an instant text: date, separator, time, fraction, zone.
INSTANT_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$"
ZONE_SUFFIX = r"(Z|[+-]\d{2}(:?\d{2})?)$"
DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
MICROS_PER_DAY = 86_400_000_000


def parse_instant(text) -> Column:
    """TIMESTAMP of a processing-time text, or NULL when it is not an instant."""
    c = as_column(text)
    zone = F.regexp_extract(c, ZONE_SUFFIX, 1)
    body = F.regexp_replace(F.regexp_replace(c, ZONE_SUFFIX, ""), "T", " ")
    offset = (
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00"))
        .when(F.length(zone) == 3, F.concat(zone, F.lit(":00")))
        .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
        .otherwise(zone)
    )
    return F.when(c.rlike(INSTANT_SHAPE), F.concat(body, offset).try_cast("timestamp"))


def utc_day_of(instant: Column) -> Column:
    """``yyyy-MM-dd`` text of the UTC calendar day of a timestamp."""
    micros = F.unix_micros(instant)
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def processing_day(text) -> Column:
    """UTC day (``yyyy-MM-dd``) of a processing-time text, NULL when unreadable."""
    return utc_day_of(parse_instant(text))


def strict_date(text) -> Column:
    """DATE of a ``yyyy-MM-dd`` text, NULL for any other text or an invalid day."""
    c = as_column(text)
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))
