"""Operators for preparing language-model training data.

Each module holds one operator with its own general interface, and the job
that applies it to the ``documents`` table of a tables folder.
"""
