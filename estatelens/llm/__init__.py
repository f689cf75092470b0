"""Preparing text corpora for language-model training.

Every module holds one operation on a table of texts as an operator over any
DataFrame with the columns it names, and the query that applies it to the
``documents``, ``pages``, ``labels`` or ``benchmark`` table of a folder.
"""
