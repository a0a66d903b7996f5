"""Transducers that deobfuscate identifiers and track the source offset of every character."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

# Cyrillic and Greek letters, dashes and periods, keyed by the ASCII character they resemble.
HOMOGLYPHS = {
    "a": "аα",
    "c": "с",
    "d": "ԁ",
    "e": "е",
    "h": "һ",
    "i": "іι",
    "j": "ј",
    "k": "κ",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "u": "υ",
    "v": "ν",
    "x": "хχ",
    "y": "у",
    "A": "АΑ",
    "B": "ВΒ",
    "C": "С",
    "E": "ЕΕ",
    "H": "НΗ",
    "I": "ІΙ",
    "J": "Ј",
    "K": "КΚ",
    "M": "МΜ",
    "N": "Ν",
    "O": "ОΟ",
    "P": "РΡ",
    "S": "Ѕ",
    "T": "ТΤ",
    "X": "ХΧ",
    "Y": "Υ",
    "Z": "Ζ",
    "-": "‐‑‒–−",
    ".": "。｡",
}
# Words for the digits 0 to 9 and for the dot separator in numbers, by language.
NUMBER_WORDS = {
    "en": "zero one two three four five six seven eight nine dot".split(),
    "de": "null eins zwei drei vier fünf sechs sieben acht neun punkt".split(),
    "es": "cero uno dos tres cuatro cinco seis siete ocho nueve punto".split(),
    "fr": "zéro un deux trois quatre cinq six sept huit neuf point".split(),
}
# TLDs that identify a domain even when its dots are surrounded by spaces, as sentence periods can be.
TOP_LEVEL_DOMAINS = ("com", "edu", "gov", "net", "org")

_HOMOGLYPH_TO_ASCII = {
    glyph: ascii_char for ascii_char, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_WORD_TO_SYMBOL = {
    word: symbol
    for words in NUMBER_WORDS.values()
    for word, symbol in zip(words, "0123456789.")
} | {"oh": "0"}
_REPEAT_COUNTS = {"": 1, "double ": 2, "triple ": 3}
_LETTERS_AS_DIGITS = str.maketrans("OoIl", "0011")

# A replacement that changed the text length: (output_start, output_end, input_start, input_end).
Edit = tuple[int, int, int, int]


@dataclass(frozen=True)
class Transducer:
    """Replaces every match of ``pattern`` with the result of calling ``rewrite`` on it.

    ``cue`` is a much cheaper prefilter: a text is scanned only if ``cue`` is truthy for its lowercase form.
    """

    pattern: re.Pattern
    rewrite: Callable[[str], str]
    cue: Callable[[str], object] = bool

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits, offset = [], 0

        def replace(match: re.Match) -> str:
            nonlocal offset
            replacement, (start, end) = self.rewrite(match[0]), match.span()
            if len(replacement) != end - start:
                edits.append(
                    (start + offset, start + offset + len(replacement), start, end)
                )
                offset += len(replacement) - (end - start)
            return replacement

        return self.pattern.sub(replace, text), edits


@dataclass(frozen=True)
class NormalizedText:
    """Normalized text with each transducer's edits, in the order they were applied."""

    text: str
    edits: Sequence[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the non-empty span ``start:end`` of the normalized text back to source offsets."""
        for edits in reversed(self.edits):
            start = _origin(edits, start)[0]
            end = _origin(edits, end - 1)[1]
        return start, end


def _origin(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the input span that produced the character at ``position`` in a transducer's output."""
    insertion_point = bisect_right(edits, position, key=lambda edit: edit[0])
    if insertion_point:
        _, output_end, input_start, input_end = edits[insertion_point - 1]
        if position < output_end:
            return input_start, input_end
        position += input_end - output_end
    return position, position + 1


def _fold_to_ascii(character: str) -> str:
    """Return the character's ASCII equivalent, or the character itself if it has none."""
    if character.isdecimal():
        return str(int(character))
    folded = _HOMOGLYPH_TO_ASCII.get(character) or unicodedata.normalize(
        "NFKC", character
    )
    return folded if len(folded) == 1 and folded.isascii() else character


def _parse_spelled_number(spelled: str) -> str:
    tokens = re.findall(r"(double |triple )?(\w+)", spelled.lower())
    return "".join(
        _WORD_TO_SYMBOL[word] * _REPEAT_COUNTS[repeat_prefix]
        for repeat_prefix, word in tokens
    )


def _contains_any(*substrings: str) -> Callable[[str], bool]:
    return lambda text: any(substring in text for substring in substrings)


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _bracketed_pattern(pattern: str) -> str:
    return rf" ?[\[({{<] ?(?:{pattern}) ?[\])}}>] ?"


def _words(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.ASCII | re.IGNORECASE)


# Unicode-aware word boundary, so accented letters count as word characters.
_WORD_BOUNDARY = r"(?u:\b)"
_ENGLISH_DIGITS = NUMBER_WORDS["en"][:10]
_ENGLISH_DIGIT = _regex_alternation(_ENGLISH_DIGITS)
_ANY_DIGIT = (
    "(?:double |triple )?"
    + _regex_alternation(
        word for word, symbol in _WORD_TO_SYMBOL.items() if symbol != "."
    )
    + _WORD_BOUNDARY
)
_ANY_DOT = _regex_alternation(
    word for word, symbol in _WORD_TO_SYMBOL.items() if symbol == "."
)
_SPACED_DOT = rf" \. (?=(?:[\w-]{{1,63}} \. ){{0,3}}{_regex_alternation(TOP_LEVEL_DOMAINS)}{_WORD_BOUNDARY})"
_DOT = _bracketed_pattern(rf"{_ANY_DOT}|\.") + rf"| dot |_dot_|-dot-|{_SPACED_DOT}"
# A bare "at" is a common word, so it matches only before a domain whose dot is also obfuscated.
_BARE_AT = rf" at (?!(?:an?|the|this|that|each|every) )(?=[\w.-]{{1,255}}?(?:{_DOT})\w)"
_AT = (
    _bracketed_pattern("at|arroba|arobase|@")
    + rf"| @ |_at_|-at-|{_BARE_AT}|(?-i: AT (?<=[a-z0-9] AT )(?=[a-z]))"
)

TRANSDUCERS = (
    # Decode HTML character references and the URL-encoded at sign.
    Transducer(
        re.compile("&(?:#[0-9]{2,6}|#[xX][0-9a-fA-F]{2,5}|commat|period|plus);"),
        html.unescape,
        _contains_any("&"),
    ),
    Transducer(_words("%40(?=[a-z])"), lambda _: "@", _contains_any("%40")),
    # Remove soft hyphens, zero-width characters and directional marks.
    Transducer(re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]"), lambda _: ""),
    # Fold homoglyphs to ASCII. Accented Latin letters are not obfuscation, so they are skipped.
    Transducer(
        re.compile("[^\x00-\x7fÀ-ɏ][^\x00-\x7f]*"),
        lambda chars: "".join(map(_fold_to_ascii, chars)),
    ),
    # Words such as "un", "dos" and "oh" are too common to parse as digits unless at least four appear in a row.
    Transducer(
        _words(
            rf"{_WORD_BOUNDARY}{_ANY_DIGIT}(?:(?: {_ANY_DOT} |, | |-){_ANY_DIGIT}){{3,}}+"
        ),
        _parse_spelled_number,
        re.compile(
            f"[ -]{_regex_alternation(_WORD_TO_SYMBOL)},?[ -]{_regex_alternation([*_WORD_TO_SYMBOL, 'double', 'triple'])}"
        ).search,
    ),
    Transducer(
        _words(
            rf"{_WORD_BOUNDARY}{_ENGLISH_DIGIT}{_WORD_BOUNDARY}(?:(?:, | |-)(?:{_ENGLISH_DIGIT}|oh){_WORD_BOUNDARY})*+"
        ),
        _parse_spelled_number,
        _contains_any(*_ENGLISH_DIGITS),
    ),
    Transducer(_words(r"\bplus ?(?=[0-9])"), lambda _: "+", _contains_any("plus")),
    Transducer(
        re.compile(r"\b[OoIl]*+[0-9][0-9OoIl]*+\b"),
        lambda number: number.translate(_LETTERS_AS_DIGITS),
        _contains_any(*"0123456789"),
    ),
    Transducer(
        _words(r" \. (?<=[0-9] \. )(?=[0-9])"), lambda _: ".", _contains_any(" . ")
    ),
    Transducer(
        _words(_AT), lambda _: "@", _contains_any("at", "arroba", "arobase", "@")
    ),
    Transducer(_words(_DOT), lambda _: ".", _contains_any("dot", " . ", *"[({<")),
)


def normalize(
    text: str, transducers: Sequence[Transducer] = TRANSDUCERS
) -> NormalizedText:
    """Apply the transducers in order and record their edits."""
    edits, lowered = [], text.lower()
    for transducer in transducers:
        if transducer.cue(lowered):
            rewritten, transducer_edits = transducer.apply(text)
            if rewritten != text:
                text, lowered = rewritten, rewritten.lower()
                edits.append(transducer_edits)
    return NormalizedText(text, edits)
