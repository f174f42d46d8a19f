"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions:

- Null text is treated as empty, and text is never truncated.
- An output column overwrites an input column of the same name. Other input columns never cause conflicts.
- Empty input produces an empty result with the usual schema.
- Intermediate results are materialized under ``spark.checkpoint.dir``, so losing an executor reruns only its tasks.
"""
