"""Column expressions: CSV fields, number parsing, calendars, genres, titles."""

from reelstats.functions.catalog import (
    NO_GENRES_MARKER,
    genre_tokens,
    has_listed_genres,
    release_year,
)
from reelstats.functions.text import (
    csv_fields,
    field,
    java_trim,
    parse_double,
    parse_long,
    strip_outer_quotes,
)
from reelstats.functions.time import (
    event_year,
    in_calendar_range,
    utc_day,
    utc_month,
    utc_year,
)

__all__ = [
    "NO_GENRES_MARKER",
    "csv_fields",
    "event_year",
    "field",
    "genre_tokens",
    "has_listed_genres",
    "in_calendar_range",
    "java_trim",
    "parse_double",
    "parse_long",
    "release_year",
    "strip_outer_quotes",
    "utc_day",
    "utc_month",
    "utc_year",
]
