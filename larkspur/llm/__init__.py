"""Operators that prepare text collections for training language models.

Each module holds one operator over a table of documents (an id, a text and
any other columns); shared parts are in ``workers``, ``ordering``, ``tokens``,
``shingles`` and ``components``.
"""
