"""Operators for preparing language-model training data.

Each module holds one operator with its own general interface, plus the job
that applies it to the tables of a data folder. Nothing outside this
subpackage depends on it.
"""
