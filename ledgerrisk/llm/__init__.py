"""Operators that turn raw text into training data for language models.

All operators follow these conventions, in addition to those in their own docstrings:

* Texts are never truncated. Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
* Operators that add columns preserve every row, including duplicates and rows with a null id. Other columns
  pass through, unless an output column of the same name overwrites them.
* Empty input produces an empty result with the usual schema.
* Reused data is staged under ``spark.checkpoint.dir``, so losing an executor only reruns its own tasks.

Nothing else in the library depends on this package.
"""
