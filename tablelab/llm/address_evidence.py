"""Distinguish obfuscated email addresses from prose and code that only look like one after normalization."""

import re

from tablelab.llm.deobfuscation import TOP_LEVEL_DOMAINS, NormalizedText

# Additional generic TLDs, and the country-code TLDs most common in email addresses.
KNOWN_TLDS = frozenset(
    """biz info io me mil ar at au be br ca ch cl cn co cz de dk es eu fi fr gr hk hu ie il in it jp kr mx nl no nz pl
    pt ro ru se sg tr tw ua uk us za""".split()
).union(TOP_LEVEL_DOMAINS)
# Host names of well-known email providers.
EMAIL_PROVIDERS = frozenset(
    "aol fastmail gmail gmx hotmail icloud mail outlook proton protonmail yahoo yandex".split()
)
# Words that commonly precede "at" in prose and in names.
COMMON_WORDS_BEFORE_AT = frozenset(
    """account aim app are article available back be blog buy called code daily deal deals details docs down found free
    get guide her here him home info information is it job jobs list live look looks me more news now offer online out
    page people price prices read shop sign site sold staff start starts stay team that them there this tickets today up
    us used value was website were work works you""".split()
)
# Words that precede a dot in code and URLs, but not in email domains.
NON_HOST_WORDS = frozenset({"self", "this", "www"})

_INFLECTED = re.compile(r"[a-z]{4,}(?:ed|ing)")


def is_plausible_email(
    source_text: str, normalized: NormalizedText, start: int, end: int
) -> bool:
    """Return whether an email-like span of the normalized text is likely to be a real address.

    The TLD must be alphabetic. That is sufficient when the at sign is literal or unambiguously obfuscated.
    The word "at" and an at sign between spaces also occur in ordinary text, so they require a known TLD, plus
    either a known email provider or no indication of prose or code.
    """
    address = normalized.text[start:end]
    local_part, _, domain = address.partition("@")
    host, *_, tld = domain.split(".")
    separator = source_text[
        slice(
            *normalized.source_span(
                start + len(local_part), start + len(local_part) + 1
            )
        )
    ]
    if separator.lower() not in (" @ ", " at ", "_at_", "-at-"):
        return tld.isalpha() and len(tld) > 1
    if (
        tld.lower() not in KNOWN_TLDS
        or host.lower() in NON_HOST_WORDS
        or not any(map(str.isalpha, local_part))
    ):
        return False
    last_word = re.split("[._-]", local_part)[-1].lower()
    if last_word in COMMON_WORDS_BEFORE_AT - {"info"} and separator != " @ ":
        return False
    is_company_mention = local_part.isalpha() and host.istitle() and separator == " at "
    return not is_company_mention and (
        host.lower() in EMAIL_PROVIDERS or not _INFLECTED.fullmatch(last_word)
    )
