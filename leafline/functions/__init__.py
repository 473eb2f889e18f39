"""Column expressions used by the cleaning and reporting operators."""

from leafline.functions.text import blank_to_null, clean_email, clean_phone, title_case
from leafline.functions.times import parse_iso_utc, time_of_day_text

__all__ = [
    "blank_to_null",
    "clean_email",
    "clean_phone",
    "title_case",
    "parse_iso_utc",
    "time_of_day_text",
]
