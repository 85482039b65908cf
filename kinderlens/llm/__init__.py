"""Operators that prepare text corpora for training language models.

Each module is one operator with a general interface; ``queries`` applies them
to the tables of a corpus folder. Nothing outside this subpackage imports it.
"""
