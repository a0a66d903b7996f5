"""Operators that turn a raw text corpus into training data for language models.

All operators follow the same conventions:

- Texts are never truncated, and a null text is treated as an empty string.
- Output columns overwrite input columns of the same name. All other columns pass through, regardless of name.
- Empty input produces an empty result with the usual schema.
- Results do not depend on row order or file layout.

``queries`` applies each operator to the ``documents`` table with production settings.
"""
