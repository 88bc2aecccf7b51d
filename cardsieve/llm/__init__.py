"""Text corpus preprocessing for language model training: deduplication, filtering, counting, mixing and sharding.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. They read only their documented columns,
so other columns can have any name. Null text is treated as an empty string, and empty input produces empty output.
Each operator documents how it handles duplicate rows and null IDs.
"""
