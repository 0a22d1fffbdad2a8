"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` applies them to
the tables of a data folder. A NULL text counts as an empty one everywhere. Columns
an operator doesn't name are ignored, so extra columns can have any name. Folders
for intermediate tables come from the session (``strataflow.output.dir``, else
``spark.checkpoint.dir``), which all executors must share.
"""
