"""Parse manually entered numbers, amounts and dates. Malformed values become null instead of raising."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName
from tablelab.functions.date_formats import parse_with_formats, anchor_pattern
from tablelab.functions.numbers import nan_to_null

DATE_FORMATS = ("yyyy-M-d", "yyyy-M-d HH:mm:ss", "yyyy/M/d", "MMMM d, yyyy")
TIMESTAMP_FORMATS = (*DATE_FORMATS, "yyyy-MM")

_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def coerce_numeric(text: ColumnOrName) -> Column:
    """Parse an ASCII number with an optional sign, decimal point and exponent as a finite double.

    The format is validated first because a plain cast also accepts ``nan``, ``40f`` and ``3d``.
    """
    numeric_text = F.regexp_extract(text, anchor_pattern(f"({_NUMBER})"), 1)
    parsed = F.nullif(numeric_text, F.lit("")).cast("double")
    # Infinity times zero is NaN, so values that overflow become null.
    return nan_to_null(parsed + parsed * 0.0)


def parse_amount(text: ColumnOrName, *, keep_sign: bool = False) -> Column:
    """Parse a monetary amount, ignoring everything but digits, dots and, with ``keep_sign``, minus signs."""
    return coerce_numeric(
        F.regexp_replace(text, r"[^0-9.-]" if keep_sign else r"[^0-9.]", "")
    )


def parse_date(text: ColumnOrName, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse text with ``parse_timestamp`` and cast the result to a date."""
    return parse_timestamp(text, formats).cast("date")


def parse_timestamp(
    text: ColumnOrName, formats: Sequence[str] = TIMESTAMP_FORMATS
) -> Column:
    """Parse text as a ``timestamp_ntz`` using the first format that fully matches and yields a valid value."""
    return F.coalesce(*parse_with_formats(text, formats))
