"""Group languages into families by language code, falling back to character n-gram similarity for unknown codes."""

import re
from collections.abc import Mapping, Sequence

import numpy as np

# ISO 639-1 and 639-3 codes of closely related languages.
FAMILIES = {
    "baltic": "lt lit lv lav".split(),
    "celtic": "br bre cy cym ga gle gd gla".split(),
    "east slavic": "be bel ru rus uk ukr".split(),
    "finnic": "et est fi fin".split(),
    "germanic": "af afr da dan de deu en eng fo fao fy fry is isl lb ltz nb nob nl nld nn nno no nor sv swe".split(),
    "indo-aryan": "as asm bn ben gu guj hi hin mr mar ne nep pa pan ur urd".split(),
    "iranian": "fa fas ku kur ps pus tg tgk".split(),
    "malayo-polynesian": "id ind jv jav ms msa su sun tl tgl".split(),
    "romance": "ca cat es spa fr fra gl glg it ita oc oci pt por ro ron".split(),
    "south slavic": "bg bul bs bos hr hrv mk mkd sl slv sr srp".split(),
    "turkic": "az aze kk kaz ky kir tk tuk tr tur tt tat uz uzb".split(),
    "west slavic": "cs ces pl pol sk slk".split(),
}

# Minimum cosine similarity between two n-gram profiles for their languages to be considered related.
MIN_FAMILY_SIMILARITY = 0.7
# The number of one-vs-one classifiers is quadratic in family size, so unknown languages are not added past this limit.
MAX_FAMILY_SIZE = 16


def group_languages(
    languages: Sequence[str],
    profiles: np.ndarray,
    known_families: Mapping[str, Sequence[str]] = FAMILIES,
) -> list[list[int]]:
    """Return each family as a list of indices into ``languages``. ``profiles`` has one n-gram vector per language.

    A tag such as ``en-US`` is grouped by its primary subtag, so tags that share one belong to the same family.
    A group with no code in ``known_families`` is then merged into the family of the most similar language,
    if any is similar enough.
    """
    family_by_code = {
        code: name for name, codes in known_families.items() for code in codes
    }
    codes = [re.split("[-_]", language)[0].lower() for language in languages]
    group_keys = [
        (code in family_by_code, family_by_code.get(code, code)) for code in codes
    ]
    family_ids = np.array([group_keys.index(key) for key in group_keys], int)
    is_known = np.array([key[0] for key in group_keys], bool)
    unit_profiles = profiles / np.linalg.norm(profiles, axis=1, keepdims=True)
    for language_id in np.flatnonzero(~is_known):
        in_family = family_ids == family_ids[language_id]
        family_sizes = np.bincount(family_ids)[family_ids]
        similarities = np.where(
            in_family | (family_sizes + in_family.sum() > MAX_FAMILY_SIZE),
            0,
            unit_profiles @ unit_profiles[language_id],
        )
        if (
            similarities.max() >= MIN_FAMILY_SIMILARITY
            and not is_known[in_family].any()
        ):
            family_ids[in_family] = family_ids[similarities.argmax()]
    return sorted(
        np.flatnonzero(family_ids == family_id).tolist()
        for family_id in np.unique(family_ids)
    )
