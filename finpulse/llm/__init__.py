"""Operators that turn raw web text into training data for language models.

Each module holds one operator. Its functions take DataFrames and settings and
return DataFrames; the last function of a module, named for the report it
gives, takes ``(spark, data_dir)`` and applies the operator to a whole table.

Shared rules for odd input, unless a module says otherwise: a null text counts
as the empty text, only the named columns are read (so further columns, of any
name, do no harm), an empty table gives an empty result, and rows are never
dropped, cut short or sampled.
"""
