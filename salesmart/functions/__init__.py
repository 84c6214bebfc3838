"""Column expressions for text, keys, contact data, dates and money."""

from salesmart.functions.dates import parse_day_first_date
from salesmart.functions.numbers import round_half_up, to_decimal, to_integral
from salesmart.functions.text import (
    clean_person_name,
    clean_phone,
    clean_postal_code,
    is_blank,
    normalize_email,
    normalize_key,
    non_blank_count,
    trim_spaces,
)

__all__ = [
    "clean_person_name",
    "clean_phone",
    "clean_postal_code",
    "is_blank",
    "non_blank_count",
    "normalize_email",
    "normalize_key",
    "parse_day_first_date",
    "round_half_up",
    "to_decimal",
    "to_integral",
    "trim_spaces",
]
