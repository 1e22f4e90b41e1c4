"""Preparation of text corpora for language-model training.

Each module holds one operator on data frames of documents, pages or vectors;
``jobs`` applies them to the tables of one folder.
"""
