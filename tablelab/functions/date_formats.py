"""Read dates by layouts such as ``dd.MM.yyyy HH:mm``, whatever the session's time zone.

Spark's ``try_to_timestamp`` passes through that zone and moves the hour which daylight saving skips. It
also raises on some texts that its older parser would have read. Here a layout becomes one regular
expression that puts the fields in ISO order, and a cast does the rest.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName

MONTH_NAMES = "january february march april may june july august september october november december".split()
_SHORT_MONTH_NAMES = [name[:3] for name in MONTH_NAMES]

# Supported fields, in Spark's datetime pattern syntax, and the ASCII-only regex for each.
FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MMMM": f"(?i:{'|'.join(MONTH_NAMES)})",
    "MMM": f"(?i:{'|'.join(_SHORT_MONTH_NAMES)})",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
    "HH": "[01][0-9]|2[0-3]",
    "H": "[01]?[0-9]|2[0-3]",
    "hh": "0[1-9]|1[0-2]",
    "h": "0?[1-9]|1[0-2]",
    "a": "(?i:am|pm)",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "SSS": "[0-9]{3}",
    "SSSSSS": "[0-9]{6}",
}

_FORMAT_TOKEN = re.compile(r"(?P<field>([A-Za-z])\2*)|'(?P<quoted>[^']*)'|.", re.DOTALL)


def anchor_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to match the entire value, allowing surrounding whitespace."""
    return rf"\A\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z"


def parse_with_formats(text: ColumnOrName, formats: Sequence[str]) -> list[Column]:
    """Return one ``parse_with_format`` column per format."""
    if isinstance(formats, str) or not formats:
        raise ValueError("Dates need a list of one or more formats.")
    return [parse_with_format(text, fmt) for fmt in formats]


def parse_with_format(text: ColumnOrName, fmt: str) -> Column:
    """Parse text as a ``timestamp_ntz``; return null if it does not fully match ``fmt`` or the date is invalid.

    Literal letters, those that are not ``FIELD_PATTERNS`` fields, must be single-quoted. An omitted month,
    day or time defaults to its earliest value, and ``yy`` uses 2000 as the base year.
    """
    pattern, fields = _compile_format(fmt)
    group_indices = {field[0]: index for index, field in enumerate(fields, start=1)}

    def get_backreference(letter: str, default: str) -> str:
        return f"${group_indices[letter]}" if letter in group_indices else default

    def extract_field(letter: str) -> Column:
        return F.lower(F.regexp_extract(text, pattern, group_indices[letter]))

    month = F.lit(get_backreference("M", "1"))
    hour = F.lit(get_backreference("H", "0"))
    if {"MMM", "MMMM"} & set(fields):
        month = F.find_in_set(
            F.substring(extract_field("M"), 1, 3), F.lit(",".join(_SHORT_MONTH_NAMES))
        )
    if "h" in group_indices:
        hour = extract_field("h").try_cast("int") % 12 + F.when(
            extract_field("a") == "pm", 12
        ).otherwise(0)
    year = f"{'20' if 'yy' in fields else ''}${group_indices['y']}-"
    time_suffix = f":{get_backreference('m', '0')}:{get_backreference('s', '0')}.{get_backreference('S', '0')}"
    iso_template = F.concat_ws(
        "",
        F.lit(year),
        month,
        F.lit(f"-{get_backreference('d', '1')} "),
        hour,
        F.lit(time_suffix),
    )
    return F.when(
        F.rlike(text, F.lit(pattern)),
        F.regexp_replace(text, pattern, iso_template).try_cast("timestamp_ntz"),
    )


def _compile_format(fmt: str) -> tuple[str, list[str]]:
    """Return a regex with one capture group per field, and the fields in group order."""
    pattern, fields = "", []
    for token in _FORMAT_TOKEN.finditer(fmt):
        if token["field"] in FIELD_PATTERNS:
            pattern += f"({FIELD_PATTERNS[token['field']]})"
            fields.append(token["field"])
        elif token["field"]:
            raise ValueError(
                f"{token['field']} in the format {fmt} is none of {', '.join(FIELD_PATTERNS)}."
            )
        else:
            pattern += re.escape(token["quoted"] or token[0][0])
    letters = [field[0] for field in fields]
    units = {letter.replace("h", "H") for letter in letters}
    if (
        "y" not in letters
        or len(units) < len(letters)
        or ("h" in letters) != ("a" in letters)
    ):
        raise ValueError(
            f"The format {fmt} must have a year, no field twice, and h only together with a."
        )
    return anchor_pattern(pattern), fields
