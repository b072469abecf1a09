"""Prepare web pages and documents as training data for language models.

The rest of the library does not depend on this package. Unless documented otherwise, each operator
returns one row per input row (including duplicates), passes other columns through, and overwrites
any input column that has the same name as one of its output columns.
"""
