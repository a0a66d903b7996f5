"""Generic DataFrame transformations, parameterized by column name."""
