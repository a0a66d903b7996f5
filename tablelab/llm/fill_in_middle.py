"""Move the middle of a text to its end, so that a model learns to fill gaps (Bavarian and others, 2022).

A document is a piece table over its text and the sentinels. Two cuts give prefix, middle and suffix,
each gets its sentinel, and a form is a permutation of these six descriptors. Restoring cuts an output
at its sentinels and applies the inverse permutation. Nothing is shuffled.
"""

from dataclasses import dataclass
from itertools import accumulate, pairwise, permutations, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import ColumnOrName, as_column
from tablelab.llm.frames import unique_column_name, flatten_struct
from tablelab.llm.piece_table import Piece, PieceTable, invert_permutation
from tablelab.llm.workers import per_value, to_valid_utf8

PLAIN = "plain"

# The order in which a form takes the pieces: sentinel, prefix, sentinel, middle, sentinel, suffix.
FIM_PERMUTATIONS = {"psm": (0, 1, 4, 5, 2, 3), "spm": (4, 5, 0, 1, 2, 3)}

_TEXT_PIECE_INDICES = (1, 3, 5)
_FIM_SCHEMA = "n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"


def find_unit_boundaries(text: bytes) -> np.ndarray:
    """The byte at which each unit starts, and the end. A unit is a run of ASCII letters or one other character."""
    codes = np.frombuffer(text, np.uint8)
    letters = (codes | 0x20) - np.uint8(ord("a")) < 26
    starts = np.append(codes & 0xC0 != 0x80, True)
    starts[1:-1] &= ~(letters[1:] & letters[:-1])
    return np.flatnonzero(starts)


@dataclass(frozen=True)
class FillInMiddle:
    """Rearranges ``percent`` of the documents, and starts ``suffix_first_percent`` of those with their suffix.

    The cuts and the form follow from the ``seed`` and the document's id, so reruns and retried tasks
    agree, and another seed gives another epoch. The ``sentinels`` open prefix, middle and suffix.
    """

    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("A percentage must lie from 0 to 100.")
        tails = [
            sentinel[start:]
            for sentinel in self.sentinels
            for start in range(1, len(sentinel))
        ]
        nested = any(one in other for one, other in permutations(self.sentinels, 2))
        if nested or any(
            sentinel.startswith(tail)
            for sentinel, tail in product(self.sentinels, tails)
        ):
            raise ValueError(
                "Sentinels that can overlap would make an output ambiguous."
            )

    def transform(
        self,
        docs: DataFrame,
        text: ColumnOrName = "text",
        doc_id: ColumnOrName = "doc_id",
    ) -> DataFrame:
        """Add ``n`` units, ``form``, ``prefix_chars``, ``middle_chars``, ``output`` and ``output_sha256``.

        A text that is null, empty or holds a sentinel stays plain, with null lengths. Equal cuts give an
        empty middle, and a long text is cut anywhere in its whole length. A null id counts as an empty
        one, and repeated rows get one result. Columns with these names are replaced, and an empty table
        stays empty.
        """
        one, other, chosen, suffix_first = self._draws(doc_id)
        drawn = F.when(suffix_first % 100 < self.suffix_first_percent, "spm").otherwise(
            "psm"
        )
        form = F.when(chosen % 100 < self.percent, drawn).otherwise(PLAIN)
        order = F.struct(
            to_valid_utf8(text).alias("text"),
            form.alias("form"),
            F.array(one, other).alias("draws"),
        )
        return _with_struct_fields(
            docs, per_value(lambda row: self._arrange(**row), _FIM_SCHEMA, order)
        )

    def restore(
        self,
        docs: DataFrame,
        output: ColumnOrName = "output",
        form: ColumnOrName = "form",
    ) -> DataFrame:
        """Add ``restored``, the text rebuilt from an output and its form alone, and ``restored_sha256``.

        A null output counts as empty. Both results are null if the form is null or unknown, or if the
        output does not have its sentinels in that form's order. Other odd rows fare as in ``transform``.
        """
        stored = F.struct(
            to_valid_utf8(output).alias("output"), as_column(form).alias("form")
        )
        restored = per_value(
            lambda row: self._restore(**row),
            "restored string, restored_sha256 string",
            stored,
        )
        return _with_struct_fields(docs, restored)

    def _draws(self, doc_id: ColumnOrName) -> list[Column]:
        """Four unsigned 32-bit numbers."""
        digest = F.sha2(
            F.concat_ws("", F.lit(f"{self.seed}:"), as_column(doc_id).cast("string")),
            256,
        )
        return [
            F.conv(F.substring(digest, 1 + 8 * place, 8), 16, 10).cast("long")
            for place in range(4)
        ]

    def _arrange(self, text: str, form: str, draws: list[int]) -> tuple:
        marks = [sentinel.encode() for sentinel in self.sentinels]
        table = PieceTable.of(text.encode(), b"".join(marks))
        edges = find_unit_boundaries(table.buffers[0])
        if (
            form == PLAIN
            or not text
            or any(sentinel in text for sentinel in self.sentinels)
        ):
            return len(edges) - 1, PLAIN, None, None, text, table.sha256()
        low, high = sorted(int(edges[draw % len(edges)]) for draw in draws)
        table = table.cut(0, low).cut(1, high)
        prefix_chars, middle_chars = (len(table.take([part]).text()) for part in (0, 1))
        for part, span in enumerate(pairwise(accumulate(map(len, marks), initial=0))):
            table = table.insert(2 * part, Piece(1, *span))
        table = table.take(FIM_PERMUTATIONS[form])
        return (
            len(edges) - 1,
            form,
            prefix_chars,
            middle_chars,
            table.text(),
            table.sha256(),
        )

    def _restore(self, output: str, form: str | None) -> tuple[str | None, str | None]:
        table = PieceTable.of(output.encode())
        if form == PLAIN:
            return output, table.sha256()
        marks = [
            self.sentinels[place // 2].encode()
            for place in FIM_PERMUTATIONS.get(form, ())[::2]
        ]
        starts = [table.buffers[0].find(mark) for mark in marks]
        if starts[:1] != [0] or starts != sorted(starts):
            return None, None
        edges = [
            edge
            for start, mark in zip(starts, marks)
            for edge in (start, start + len(mark))
        ]
        for place, edge in enumerate(edges[1:]):
            table = table.cut(place, edge)
        table = table.take(invert_permutation(FIM_PERMUTATIONS[form])).take(
            _TEXT_PIECE_INDICES
        )
        return table.text(), table.sha256()


def _with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    name = unique_column_name(docs, "fields")
    return flatten_struct(docs.withColumn(name, struct), name)
