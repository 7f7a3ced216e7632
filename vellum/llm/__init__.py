"""Operators that prepare text corpora for training language models.

Each module holds one operator over tables of documents (or conversations). The ready-made
jobs over a folder of tables are in :mod:`vellum.llm.jobs`.
"""
