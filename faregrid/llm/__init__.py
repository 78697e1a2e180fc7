"""Operators that prepare text corpora for language-model training.

Each module holds one operator on a table of documents (or web pages) with its
own general interface; ``queries`` applies them to a folder of tables. Nothing
outside this subpackage imports it.
"""
