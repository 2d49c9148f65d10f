"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, web pages or
conversations; ``queries`` applies them to a folder of tables.
"""
