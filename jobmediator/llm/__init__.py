"""Preparation of text corpora for language-model training.

Each module holds one operator over a DataFrame of documents, pages or
conversations, and the query that applies it to the tables of a corpus folder.
"""
