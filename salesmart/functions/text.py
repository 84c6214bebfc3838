"""Text, key and contact-field expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation. Trimming removes U+0020 spaces only: tabs and no-break
spaces are data and survive it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters a person name may keep; everything else becomes a space.
NAME_ALLOWED_CHARACTERS = "A-Za-z '\\-"
# Placeholder for a name that is blank after cleaning.
UNKNOWN = "Unknown"
# Quality flag values.
MISSING = "MISSING"
CLEANED = "CLEANED"
VALID = "VALID"
INVALID = "INVALID"
# A basic address shape: local part, '@', a domain with an inner dot.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"
# Phone values that stand for "no phone": empty text and a spreadsheet error.
PHONE_NULL_VALUES = ("", "#ERROR!")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 spaces; NULL stays NULL."""
    return F.trim(_col(c).cast("string"))


def normalize_key(c: ColumnOrName) -> Column:
    """Business key: spaces trimmed, then upper-cased."""
    return F.upper(trim_spaces(c))


def is_blank(c: ColumnOrName) -> Column:
    """True for NULL or for a value that is empty after trimming spaces."""
    t = trim_spaces(c)
    return t.isNull() | (t == F.lit(""))


def non_blank_count(*cols: ColumnOrName) -> Column:
    """Number of the given values that are neither NULL nor ''."""
    terms = [F.when(_col(c).isNotNull() & (_col(c) != F.lit("")), 1).otherwise(0) for c in cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def clean_person_name(
    c: ColumnOrName, allowed: str = NAME_ALLOWED_CHARACTERS, default: str = UNKNOWN
) -> tuple[Column, Column, Column]:
    """Clean a person name.

    Returns ``(trimmed_raw, cleaned, flag)``. Cleaning, in order: every
    character outside ``allowed`` becomes a space, white-space runs collapse
    to one space, spaces beside a hyphen go, edge spaces go; a blank result
    becomes ``default``. The flag is MISSING for a blank input, CLEANED when
    cleaning changed the text, else VALID.
    """
    raw = trim_spaces(c)
    spaced = F.regexp_replace(raw, f"[^{allowed}]", " ")
    collapsed = F.regexp_replace(spaced, r"\s+", " ")
    tightened = F.regexp_replace(collapsed, r" ?- ?", "-")
    result = F.trim(tightened)
    cleaned = F.when(result.isNull() | (result == ""), F.lit(default)).otherwise(result)
    flag = (
        F.when(raw.isNull() | (raw == ""), F.lit(MISSING))
        .when(result != raw, F.lit(CLEANED))
        .otherwise(F.lit(VALID))
    )
    return raw, cleaned, flag


def clean_postal_code(c: ColumnOrName, width: int = 5) -> Column:
    """Repair a postal code exported as a number.

    One trailing ``.0`` is dropped; an all-digit code shorter than ``width``
    is left-padded with zeros; anything else is kept.
    """
    base = F.regexp_replace(trim_spaces(c), r"\.0\z", "")
    short_digits = base.rlike(r"^[0-9]+\z") & (F.length(base) < width)
    return F.when(short_digits, F.lpad(base, width, "0")).otherwise(base)


def normalize_email(c: ColumnOrName, pattern: str = EMAIL_PATTERN) -> tuple[Column, Column]:
    """Lower-cased, trimmed email and its VALID/INVALID flag. Values are kept."""
    email = F.lower(trim_spaces(c))
    flag = F.when(email.isNotNull() & email.rlike(pattern), F.lit(VALID)).otherwise(F.lit(INVALID))
    return email, flag


def clean_phone(c: ColumnOrName, null_values: tuple[str, ...] = PHONE_NULL_VALUES) -> tuple[Column, Column]:
    """Trimmed phone, NULL for empty or error values, and its flag. No format check."""
    t = trim_spaces(c)
    phone = F.when(t.isin(*null_values), F.lit(None).cast("string")).otherwise(t)
    flag = F.when(phone.isNull(), F.lit(INVALID)).otherwise(F.lit(VALID))
    return phone, flag
