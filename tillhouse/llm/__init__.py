"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless its own
docstring says otherwise, it handles edge cases as follows:

* It returns one row per input row, so duplicate rows produce duplicate results, and empty input
  produces an empty result with the usual schema.
* Null text is treated as empty. Text of any length is processed without truncation.
* Null IDs are passed through. Rows that share an ID are each evaluated on their own text.
* Other columns are never read, regardless of their names. The ``drop_*`` functions return the
  retained rows with all columns unchanged.

Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""
