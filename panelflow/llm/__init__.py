"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``)
and its docstring says what null, empty and repeated rows give.  ``queries``
applies the operators, with production parameters, to a folder of tables.
"""
