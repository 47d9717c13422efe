"""Operators that prepare and search training data: text clean-up, deduplication, language, tokens and vectors.

Each module holds one operator over DataFrames; ``queries`` applies them to whole tables of a folder.  Nothing
else in the package depends on this subpackage.
"""
