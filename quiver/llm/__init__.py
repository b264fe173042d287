"""Operators that prepare text and vectors for training language models.

Each module holds one operator as DataFrame -> DataFrame functions with its
own parameters; ``queries`` applies them to the tables of a data folder.
Nothing outside this package imports it.
"""
