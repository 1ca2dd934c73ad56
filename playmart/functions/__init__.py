"""Column -> Column helpers. All are built-in Spark expressions (no UDFs), so
they stay inside whole-stage code generation."""

from playmart.functions.parse import (
    event_instant,
    parse_count,
    parse_double,
    parse_rounded_int,
    release_day,
    release_year,
)
from playmart.functions.text import match_key, primary_artist
from playmart.functions.keys import surrogate_key
from playmart.functions.numeric import decade, is_complete, safe_ratio, threshold_label, utc_date
