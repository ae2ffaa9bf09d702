"""Parse store numbers, email addresses, dates, amounts and percentages from document text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storefolio.functions.columns import ColumnOrName
from storefolio.functions.text import empty_to_null

# Date and currency formats used in the documents.
MONTHS = "January February March April May June July August September October November December".split()
MONTH_PATTERN = "(?:" + "|".join(MONTHS) + ")"
WRITTEN_DATE_PATTERN = MONTH_PATTERN + " [0-9]{1,2}, (?!0000)[0-9]{4}"
ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATE_PATTERN = f"(?:{WRITTEN_DATE_PATTERN}|{ISO_DATE_PATTERN})"
DOLLAR_PATTERN = r"\$[0-9]+(?:,[0-9]{3})*+(?:\.[0-9]+)?"


def store_number(text: ColumnOrName) -> Column:
    """Remove every ``#`` from a store number, leaving the rest unchanged."""
    return F.replace(text, F.lit("#"), F.lit(""))


def normalize_email(text: ColumnOrName) -> Column:
    """Lowercase an email address; null if it is empty."""
    return empty_to_null(F.lower(text))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a leading date formatted like ``March 5, 2025`` or ``2025-03-05``; null if missing or invalid."""
    pattern = f"^({MONTH_PATTERN}) ([0-9]{{1,2}}), (?!0000)([0-9]{{4}})"
    month, day, year = (F.regexp_extract(text, pattern, group) for group in (1, 2, 3))
    return F.coalesce(
        F.concat_ws("-", year, F.array_position(F.lit(MONTHS), month), day).try_cast(
            "date"
        ),
        F.regexp_extract(text, "^" + ISO_DATE_PATTERN, 0).try_cast("date"),
    )


def dollar_amount(text: ColumnOrName) -> Column:
    """Extract the first dollar amount, rounded half up to cents; null if it is missing or at least one trillion."""
    return F.translate(F.regexp_extract(text, DOLLAR_PATTERN, 0), "$,", "").try_cast(
        "decimal(14,2)"
    )


def percentage(text: ColumnOrName) -> Column:
    """Parse a percentage such as ``87`` or ``87.5%``; null if malformed or above 100."""
    value = F.regexp_extract(text, r"^ *+([0-9]+(?:\.[0-9]+)?)%? *\z", 1).try_cast(
        "double"
    )
    return F.when(value <= 100, value)


def processing_time() -> Column:
    """Return the current UTC time as ``TIMESTAMP_NTZ``, regardless of the session time zone."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
