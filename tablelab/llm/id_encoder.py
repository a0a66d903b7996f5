"""Encode texts as packed token IDs with the ``tokenizers`` library, caching the encoding of each word."""

from collections.abc import Callable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablelab.llm.workers import BoundedCache

_WORD_CACHE_SIZE = 1_200_000
_PUNCTUATION_AFTER_LETTER = "([A-Za-zß-öø-ÿ])([!-/:;?])"


class IdEncoder:
    """Encodes texts as little-endian token IDs of ``id_bytes`` bytes each, terminated by ``end_id``.

    Some tokenizers use an end-of-word suffix, discard whitespace and split at punctuation that follows a
    word. This is detected by encoding probe texts. For such tokenizers, a text's IDs are the concatenated
    IDs of its words, so only uncached words are tokenized. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: bytes, end_id: int):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self.id_bytes = 2 if max(end_id, *vocabulary.values()) < 2**16 else 4
        self._end = end_id.to_bytes(self.id_bytes, "little")
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._known = BoundedCache(self._packed, _WORD_CACHE_SIZE)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_texts = pa.array(
            [
                " It's  of the\tNew York\n\nU.S. etc., i.e.: 1 2 .\v, \fé so; no?!\r\n",
                *added_tokens,
            ]
        )
        self._separable = bool(suffix) and self._word_by_word(
            probe_texts
        ) == self._whole(probe_texts)

    def __call__(self, texts: pa.Array) -> list[bytes]:
        packed = self._word_by_word(texts) if self._separable else self._whole(texts)
        return [ids + self._end for ids in packed.to_pylist()]

    def _encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids,
            f"<u{self.id_bytes}",
        )

    def _packed(self, text: str) -> bytes:
        return self._encode(text).tobytes()

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._packed, texts.to_pylist()), pa.binary())

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        def split_punctuation_and_encode(words: pa.Array) -> pa.Array:
            return _encode_by_distinct_word(
                pc.replace_substring_regex(words, _PUNCTUATION_AFTER_LETTER, r"\1 \2"),
                self._words,
            )

        return _encode_by_distinct_word(texts, split_punctuation_and_encode)

    def _words(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        for uncached_batch in batched(
            [word for word in words if word not in self._known and word.isalpha()], 200
        ):
            self._learn(uncached_batch)
        return pa.array([self._known[word] for word in words], pa.binary())

    def _learn(self, words: Sequence[str]) -> None:
        """Encode and cache a batch of words in one call. Nothing is cached if one is split into several words."""
        ids = self._encode(" ".join(words))
        packed = ids.tobytes()
        end_offsets = (
            (np.flatnonzero(self._ends_word[ids]) + 1) * self.id_bytes
        ).tolist()
        if len(end_offsets) == len(words):
            for word, start, end in zip(words, [0, *end_offsets], end_offsets):
                self._known.remember(word, packed[start:end])


def _encode_by_distinct_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Concatenate the encoded words of each text, passing each distinct word to ``encode`` only once."""
    words = pc.ascii_split_whitespace(texts)
    dictionary_encoded = words.values.dictionary_encode()
    packed = encode(dictionary_encoded.dictionary).take(dictionary_encoded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, packed), b"")
