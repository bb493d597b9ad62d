"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with a general interface; ``queries`` holds
the jobs that run them over the tables of a data folder.
"""
