"""Operators that prepare large text collections for language-model training.

Each module holds one operator with its own general interface, and the job that applies
it to the ``documents`` (or ``embeddings``) table of a data folder.
"""
