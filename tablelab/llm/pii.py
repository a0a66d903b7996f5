"""Detect and redact email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run on both the raw and the normalized text. Matches in the normalized text are
mapped back, so every span is given as code point offsets into the source text, with an exclusive end.
"""

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName
from tablelab.llm.address_evidence import is_plausible_email
from tablelab.llm.deobfuscation import normalize
from tablelab.llm.workers import apply_text_udf

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
# The patterns avoid catastrophic backtracking, so matching takes linear time for any text length.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_FIRST_WINDOW, _WINDOW_GROWTH = 64, 8

Match = tuple[str, int, int]


class PiiSpan(NamedTuple):
    """A PII match in a text. ``plain`` is true if it is detected in the full raw text, without normalization."""

    kind: str
    start: int
    end: int
    plain: bool


def find_pii(
    docs: DataFrame, text: ColumnOrName = "text", output_col: str = "pii"
) -> DataFrame:
    """Add an array column with the PII spans in each text, sorted by start, kind and end.

    Spans may overlap. Null or empty texts have no spans, long texts are scanned in full, and duplicate rows
    get identical spans. An existing ``output_col`` is overwritten, and empty input gives an empty result.
    """
    spans = apply_text_udf(
        find_spans,
        "array<struct<kind: string, start: int, end: int, plain: boolean>>",
        text,
    )
    return docs.withColumn(output_col, spans)


def redact_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``; overlapping spans share one placeholder.

    All rows and all other columns are preserved. Texts without PII, including nulls, are unchanged. Long texts
    are redacted in full, duplicate rows are redacted identically, and empty input gives an empty result.
    """
    return docs.withColumn(
        text, F.coalesce(apply_text_udf(_redact_text, "string", text), text)
    )


def find_spans(text: str) -> list[PiiSpan]:
    """Return the plain and obfuscated PII spans in a single text.

    One identifier can prevent an adjacent one from matching, as when a card number follows an IP address
    and appears to start inside it. Each gap between matches is therefore rescanned separately.
    """
    plain_matches = set(detect_pii(text))
    matches = plain_matches | _detect_obfuscated(text)
    gaps = _unmatched_ranges(matches, 0, len(text))
    while gaps:
        start, end = gaps.pop()
        new_matches = _detect_near_gap_edges(text, start, end)
        matches |= new_matches
        gaps += _unmatched_ranges(new_matches, start, end)
    return [
        PiiSpan(*match, match in plain_matches)
        for match in sorted(matches, key=_match_sort_key)
    ]


def _unmatched_ranges(
    matches: Iterable[Match], start: int, end: int
) -> list[tuple[int, int]]:
    """Return the gaps between matches in ``start:end``. A range without matches needs no rescan, so it has no gaps."""
    bounds = [
        start,
        *(bound for _, *span in _merge_overlapping_matches(matches) for bound in span),
        end,
    ]
    return [
        (low, high)
        for low, high in zip(bounds[::2], bounds[1::2])
        if 0 < high - low < end - start
    ]


def _detect_near_gap_edges(text: str, start: int, end: int) -> set[Match]:
    """Find the matches nearest to the edges of a gap, the only places where the context changed since the last scan.

    Windows grow from both edges until one contains a match, falling back to the whole gap. The cost of a match is
    roughly proportional to its distance from an edge, so any chain of adjacent identifiers takes near-linear time.
    """
    window_size = _FIRST_WINDOW
    while _WINDOW_GROWTH * window_size <= end - start:
        for window_start, safe_start in (
            (start, start),
            (end - window_size, end - window_size // 2),
        ):
            # Ignore the half of the window next to its cutoff, where a match could be a truncated part of a longer one.
            matches = _detect_in_range(text, window_start, window_start + window_size)
            safe_spans = [
                span
                for _, *span in _merge_overlapping_matches(matches)
                if safe_start <= span[0] < span[1] <= safe_start + window_size // 2
            ]
            if safe_spans:
                return {
                    match
                    for match in matches
                    if safe_spans[0][0] <= match[1] < safe_spans[-1][1]
                }
        window_size *= _WINDOW_GROWTH
    return _detect_in_range(text, start, end)


def _detect_in_range(text: str, start: int, end: int) -> set[Match]:
    substring = text[start:end]
    return {
        (kind, start + low, start + high)
        for kind, low, high in (*detect_pii(substring), *_detect_obfuscated(substring))
    }


def detect_pii(text: str) -> Iterator[Match]:
    """Yield ``(kind, start, end)`` for each kind's leftmost non-overlapping matches, skipping those that fail validation."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        if start < domain.start():
            yield "email", start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def _detect_obfuscated(text: str) -> set[Match]:
    normalized = normalize(text)
    if normalized.text == text:
        return set()
    return {
        (kind, *normalized.source_span(start, end))
        for kind, start, end in detect_pii(normalized.text)
        if kind != "email" or is_plausible_email(text, normalized, start, end)
    }


def _is_ip(address: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    """Return whether ``number`` has 12 to 19 digits and a valid Luhn checksum."""
    digits = number.replace(" ", "").replace("-", "")
    weighted_digits = (
        int(digit) << index % 2 for index, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0
    )


def _is_phone(number: str) -> bool:
    return 9 <= sum(map(str.isdigit, number)) <= 15


def _match_sort_key(match: Match) -> tuple[int, int, int]:
    kind, start, end = match
    return start, PII_KINDS.index(kind), end


def _merge_overlapping_matches(matches: Iterable[Match]) -> list[list]:
    """Merge overlapping matches into ``[kind, start, end]`` intervals, sorted by start and keeping the first kind."""
    merged = []
    for kind, start, end in sorted(matches, key=_match_sort_key):
        if merged and start < merged[-1][2]:
            merged[-1][2] = max(end, merged[-1][2])
        else:
            merged.append([kind, start, end])
    return merged


def _redact_text(text: str) -> str | None:
    """Return the redacted text, or None if it has no PII, to avoid serializing unchanged text back to the JVM."""
    parts, cursor = [], 0
    for kind, start, end in _merge_overlapping_matches(
        span[:3] for span in find_spans(text)
    ):
        parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = end
    return "".join(parts) + text[cursor:] if parts else None
