"""Column expressions shared by all jobs: day rule, skill tokens, title match."""

from hirescope.functions.text import (
    contains_pattern,
    normalize_skill,
    skill_tokens,
    title_matches,
)
from hirescope.functions.times import parse_instant, processing_day, strict_date
