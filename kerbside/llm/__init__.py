"""Operators that prepare training text for language models.

Each module holds one operator on DataFrames and a ``*_job`` function that
applies it to the tables of a data folder.
"""
