"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this subpackage. Its operators follow these conventions:

- They read only the columns listed in their docstrings. Null text is treated as an empty string.
- An operator that *adds* columns preserves the input columns, overwriting any with the same name as
  an output column. An operator that *returns* a list of columns ignores all others.
- Every input row is processed, including duplicates and rows with a null ID. Empty input produces
  an empty result.
"""
