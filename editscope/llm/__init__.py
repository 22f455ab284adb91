"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame and the names of its id and text columns,
ignores all other columns, and returns new columns of its own; ``queries``
applies each of them to a stored table with production parameters.
"""
