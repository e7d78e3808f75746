"""Preparing text corpora for training language models.

Each module holds one operator on whole tables of documents, pages or vectors;
``queries`` applies them to the tables of a folder.
"""
