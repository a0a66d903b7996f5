"""Single-pass byte-pair encoding (BPE), using dynamic programming over the last token of each prefix.

BPE always merges the adjacent pair that forms the highest-scoring piece, breaking ties to the left. A
token sequence is the BPE encoding of its text if and only if the same holds for every adjacent pair
in isolation; such pairs are called compatible. Each prefix of a text therefore has a unique
last token: the piece ending there that is compatible with the preceding last token.
"""

import math
from collections.abc import Mapping

import ahocorasick

from tablelab.llm.workers import BoundedCache

_PAIR_CACHE_SIZE = 300_000


class PrefixTable:
    """BPE tokenizer that splits texts into vocabulary pieces, given the merge score of each piece."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._histories = BoundedCache(self._history, _PAIR_CACHE_SIZE)
        self._compatible = BoundedCache(self._test_pair, _PAIR_CACHE_SIZE)
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            if len(piece) > 1:
                self._automaton.add_word(piece, (piece, len(piece)))
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Tokenize ``text``. An unmerged character becomes its own token, even if it is out of vocabulary."""
        # last_token[n] is the last token of the first n characters: the n-th character unless a longer piece is compatible.
        last_token = ["", *text]
        compatible = self._compatible
        for index, (piece, length) in self._automaton.iter(text):
            end = index + 1
            if (
                len(last_token[end]) == 1
                and compatible[last_token[end - length], piece]
            ):
                last_token[end] = piece
        tokens, end = [], len(text)
        while end:
            tokens.append(last_token[end])
            end -= len(last_token[end])
        return tokens[::-1]

    def _history(self, token: str) -> list[tuple[str, str, float]]:
        """Run BPE on ``token`` alone and return the first symbol, last symbol and next merge score at each step."""
        symbols, states = list(token), []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-math.inf)
            states.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return states
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _test_pair(self, pair: tuple[str, str]) -> bool:
        """Check compatibility by replaying both tokens' merges in order; no merge across their boundary may take priority."""
        left, right = pair
        if self._histories[right][-1][0] != right:
            return False
        if not left:
            return True
        left_states = iter(self._histories[left])
        right_states = iter(self._histories[right])
        (_, tail, left_score), (head, _, right_score) = next(left_states), next(
            right_states
        )
        while True:
            boundary_score = self._scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, tail, left_score = next(left_states)
            else:
                head, _, right_score = next(right_states)
