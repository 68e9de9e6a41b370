"""Operators that turn raw text into training data for language models.

All operators follow these conventions, in addition to those in their own docstrings:

- Null text is treated as an empty string. Texts are processed in full, regardless of length.
- A null id is a valid id and sorts last. Rows with the same id but different text are distinct documents.
- Each operator reads only its documented input columns, so extra columns can't cause name collisions.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""

from hexloom.runtime import register_modules_by_value

register_modules_by_value(__name__)
