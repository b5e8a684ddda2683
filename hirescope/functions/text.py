"""Text expressions: skill lists, skill normalisation and title search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (Java's Unicode-aware \s).
EDGE_SPACE = r"(?U)^\s+|\s+$"


def as_column(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def skill_tokens(skills) -> Column:
    """ARRAY of the raw tokens of a skill list: cut at every comma, untrimmed.

    ``'SQL,,Go,'`` gives ``['SQL', '', 'Go', '']``; a NULL list gives NULL,
    which ``explode`` turns into no rows.  The separator is a plain comma, so
    no regex quoting is needed.
    """
    return F.split(as_column(skills), ",", -1)


def normalize_skill(token) -> Column:
    """Token without surrounding Unicode white space, lower-cased."""
    return F.lower(F.regexp_replace(as_column(token), EDGE_SPACE, ""))


def contains_pattern(text: str) -> str:
    """LIKE pattern that finds ``text`` anywhere in a title.

    ``%`` and ``_`` inside the search stay wildcards, as users of the
    dashboard expect; a backslash is doubled so that it is a literal character
    instead of Spark's escape.
    """
    return "%" + text.replace("\\", "\\\\") + "%"


def contains_pattern_col(text) -> Column:
    """Column form of :func:`contains_pattern`, for searches held in a table."""
    return F.concat(F.lit("%"), F.replace(as_column(text), F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def title_matches(title, text) -> Column:
    """Case-sensitive LIKE containment of a search text in a title.

    ``text`` is a bound Python value (never pasted into SQL), so quotes in it
    are plain characters.  A NULL title never matches, an empty text matches
    every non-NULL title and a NULL text matches nothing.
    """
    if text is None:
        return F.lit(False)
    return as_column(title).like(contains_pattern(text))
