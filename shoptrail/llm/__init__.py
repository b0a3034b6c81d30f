"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames. ``jobs`` applies them to the tables in a corpus
directory. Nothing else in the library depends on this package.

Operators that add columns preserve all input rows and columns, but overwrite any input column with
the same name as an output column.
"""
