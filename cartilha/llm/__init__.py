"""Operators that prepare a text corpus for training language models.

Each module defines one operator, followed by a job that takes `(spark, data_dir)` and runs it on
a directory of tables. Unless an operator documents otherwise:

- Null text is treated as an empty string, a null id is a regular id, and duplicate rows are
  separate documents. Empty input produces an empty result with the same columns.
- Input columns are passed through, unless a result column of the same name replaces them.
- Intermediate tables are written to `spark.checkpoint.dir`, so they survive executor loss.
"""
