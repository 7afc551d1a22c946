"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless stated otherwise:

- null text is treated as empty, and text is never truncated;
- ``doc_id`` may be null or duplicated, and every input row gets a result, including duplicates;
- other columns are ignored regardless of name, and functions that return documents preserve them;
- an empty corpus produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
