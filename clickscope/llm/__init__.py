"""Operators that prepare text for the training of language models.

Each module holds one operator over a table of documents or conversations;
``jobs`` applies them to the tables of a data folder.
"""
