"""Test the language-family and one-vs-one classifiers against a reference with one weight dict per classifier."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tablelab.llm.language_id import (
    ClassifierHierarchy,
    character_features,
    fit_language_model,
    identify_language,
)
from tests.llm.corpus import SYLLABLES, make_document, make_documents_df, prose

CODES = list(SYLLABLES)
FAMILIES = [[0, 1, 2], [3, 4]]


def test_sparse_updates_and_voting_match_reference():
    examples = [
        (*character_features(prose(n, 3, CODES[n % 5])), n % 5) for n in range(150)
    ]
    family_slots = [
        {slot for slots, _, label in examples if label in family for slot in slots}
        for family in FAMILIES
    ]
    weights = defaultdict(Counter)

    def margin(classifier, slots, values) -> float:
        return sum(
            weights[classifier][slot] * float(value)
            for slot, value in zip(slots, values)
        )

    def predict_family_probs(*features) -> np.ndarray:
        exp_margins = np.exp([margin(family, *features) for family in (0, 1)])
        return exp_margins / exp_margins.sum()

    for *features, label in examples:
        true_family = int(label in FAMILIES[1])
        steps = {
            family: (family, (family == true_family) - prob)
            for family, prob in enumerate(predict_family_probs(*features))
        }
        for pair in combinations(FAMILIES[true_family], 2):
            sign = (label == pair[0]) - (label == pair[1])
            steps[pair] = true_family, sign * (sign * margin(pair, *features) < 1)
        for classifier, old_weights in weights.items():
            weights[classifier] = Counter(
                {slot: weight * (1 - 1e-5) for slot, weight in old_weights.items()}
            )
        for classifier, (family, step) in steps.items():
            weights[classifier].update(
                {
                    slot: step * float(x)
                    for slot, x in zip(*features)
                    if slot in family_slots[family]
                }
            )

    hierarchy = ClassifierHierarchy(CODES, FAMILIES, list(map(sorted, family_slots)))
    hierarchy.learn(state := np.zeros(hierarchy.size), examples)
    for i in range(100):
        features = character_features(prose(-i, 1, CODES[i % 5]))
        family, margins = FAMILIES[
            predict_family_probs(*features).argmax()
        ], defaultdict(list)
        for lang_a, lang_b in combinations(family, 2):
            margins[lang_a].append(margin((lang_a, lang_b), *features))
            margins[lang_b].append(-margins[lang_a][-1])
        winner = max(
            family,
            key=lambda language: (
                sum(m > 0 for m in margins[language]),
                min(margins[language]),
            ),
        )
        score = predict_family_probs(*features).max() / (
            1 + math.exp(-2 * min(margins[winner]))
        )
        assert hierarchy.decide(state, *features) == (
            CODES[winner],
            pytest.approx(score, abs=1e-5),
        )


def test_exact_tie_resolves_to_first_language_code():
    hierarchy = ClassifierHierarchy(sorted(CODES), FAMILIES, [[1, 2], [2, 3]])
    assert hierarchy.decide(np.zeros(hierarchy.size), np.array([2]), np.ones(1)) == (
        "de",
        0.25,
    )


@pytest.mark.parametrize(
    ("tags", "families"),
    [
        (
            ["en-US", "de_DE", "NL", "fra", "spa_Latn"],
            [{"en-US", "de_DE", "NL"}, {"fra", "spa_Latn"}],
        ),
        (
            ["qaa", "qab", "qac", "qad-A", "qad-B"],
            [{"qaa"}, {"qab", "qac"}, {"qad-A", "qad-B"}],
        ),
    ],
    ids=["other forms of known codes", "unknown codes"],
)
def test_groups_related_languages_with_variant_or_unknown_tags(spark, tags, families):
    docs = make_documents_df(
        spark,
        [make_document(n, prose(n, 20, CODES[n % 5]), tags[n % 5]) for n in range(400)],
    )
    model = fit_language_model(docs.filter("doc_id < 300"))
    assert [
        {model.hierarchy.languages[n] for n in family}
        for family in model.hierarchy.families
    ] == families
    assert (
        identify_language(docs.filter("doc_id >= 300"), model)
        .filter("lang_pred != lang")
        .isEmpty()
    )


def test_preserves_hash_space_with_1000_languages_and_rejects_oversized_models(spark):
    # Synthetic languages with disjoint four-letter alphabets.
    rng = random.Random(1)
    alphabets = [[chr(0x4E00 + 4 * n + k) for k in range(4)] for n in range(1000)]
    rows = [
        make_document(
            n, "".join(rng.choices(alphabets[n % 1000], k=30)), f"x{n % 1000:03}"
        )
        for n in range(3000)
    ]
    docs = make_documents_df(spark, rows)
    model = fit_language_model(docs.filter("doc_id < 2000"))
    expected_slots = np.union1d(
        *(character_features(rows[n]["text"])[0] for n in (0, 1000))
    )
    assert (
        list(model.hierarchy.slots[0]) == list(expected_slots)
        and model.hierarchy.size < 100_000
    )
    assert (
        identify_language(docs.filter("doc_id >= 2000"), model)
        .filter("lang_pred != lang")
        .isEmpty()
    )
    for limit in ({"max_weights": 100}, {"max_languages": 9}):
        with pytest.raises(ValueError, match=next(iter(limit))):
            fit_language_model(docs.filter("doc_id < 10"), **limit)
