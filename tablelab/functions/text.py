"""Text normalization and validation with support for Unicode letters and whitespace."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName, as_column, replace_values

_SPACE = r"\p{IsWhite_Space}"
_WORD = r"\p{L}\p{N}_"

# An ASCII local part, a domain and a top-level domain of two or more letters.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace, including tabs and non-breaking spaces."""
    # The lookbehind ensures each whitespace run is tried only once, which keeps matching linear on long runs.
    return F.regexp_replace(
        text, rf"\A{_SPACE}++|{_SPACE}(?<!{_SPACE}{{2}}){_SPACE}*+\z", ""
    )


def capitalize(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest."""
    # Lowercase the whole string before slicing, because a Greek sigma's form depends on what precedes it.
    first_char = F.substring(text, 1, 1)
    return F.concat(
        F.upper(first_char), F.substr(F.lower(text), F.length(F.lower(first_char)) + 1)
    )


def title_case(text: ColumnOrName) -> Column:
    """Capitalize every run of letters, including those after a hyphen, an apostrophe or a digit."""
    # initcap only splits words on spaces, so insert a temporary space before each run of letters.
    spaced = F.regexp_replace(text, r"(\P{L})(?=\p{L})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"(\P{L}) (?=\p{L})", "$1")


def standardize_category(text: ColumnOrName, synonyms: Mapping[str, str]) -> Column:
    """Strip and capitalize a label, then apply ``synonyms``, whose keys must be capitalized."""
    return replace_values(capitalize(strip(text)), synonyms)


def standardize_title(text: ColumnOrName, blank_as: str) -> Column:
    """Strip and title-case a name, replacing blank values with ``blank_as``."""
    return replace_values(title_case(strip(text)), {"": blank_as})


def is_valid_email(text: ColumnOrName) -> Column:
    """Return true when the entire untrimmed value matches ``EMAIL_PATTERN``, and false for null."""
    return F.coalesce(F.rlike(text, F.lit(rf"\A{EMAIL_PATTERN}\z")), F.lit(False))


def mask_invalid(value: ColumnOrName, is_valid: Column, placeholder: str) -> Column:
    """Keep valid values and replace all others with ``placeholder``."""
    return F.when(is_valid, as_column(value)).otherwise(placeholder)


def clean_text(text: ColumnOrName) -> Column:
    """Lowercase text, remove URLs, mentions, hashtags and punctuation, and collapse whitespace.

    Removed characters are not replaced by spaces, so "isn't" becomes "isnt". Null becomes an empty string.
    """
    lowered = F.lower(F.coalesce(text, F.lit("")))
    without_urls = F.regexp_replace(lowered, rf"(?:http|www)[^{_SPACE}]++", "")
    words = F.regexp_replace(without_urls, rf"[@#][{_WORD}]*+|[^{_WORD}{_SPACE}]", "")
    # The pattern skips single ASCII spaces, which need no replacement.
    return F.trim(F.regexp_replace(words, rf"{_SPACE}(?:{_SPACE}++|(?<! ))", " "))


def word_count(cleaned_text: ColumnOrName) -> Column:
    """Count the words in text normalized by ``clean_text``."""
    return F.when(F.octet_length(cleaned_text) == 0, 0).otherwise(
        F.size(F.split(cleaned_text, " "))
    )
