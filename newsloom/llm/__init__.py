"""Preparing documents for training language models: one module for each operation.

Every operation is a function from DataFrames to DataFrames with its own parameters; the function
``document_…`` or ``page_…`` beside it applies it to the whole table of a data folder.
"""
