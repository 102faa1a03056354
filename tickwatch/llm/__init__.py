"""Operators that turn raw web text into training data for language models.

Each module holds one operator, which works on any DataFrame, and a query of
``(spark, data_dir)`` that applies it to a whole stored table.
"""
