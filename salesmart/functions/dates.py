"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.text import ColumnOrName, trim_spaces

# Day first: one or two digit day and month, four digit year, whole string.
DAY_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DAY_FIRST_FORMAT = "d/M/yyyy"


def parse_day_first_date(c: ColumnOrName) -> Column:
    """Parse ``d/M/yyyy`` text into a date; NULL when it is not a real date.

    The shape check rejects ISO dates, two-digit years and trailing text
    before the strict parser rejects impossible days and months.
    """
    s = trim_spaces(c)
    return F.when(s.rlike(DAY_FIRST_SHAPE), F.try_to_date(s, DAY_FIRST_FORMAT))
