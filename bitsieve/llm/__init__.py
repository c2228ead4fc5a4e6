"""Operators that turn crawled pages and documents into training data for language models.

Each operator reads only the specified columns, so other columns may have any name. Columns added
by an operator overwrite input columns of the same name.
"""
