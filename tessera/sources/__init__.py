"""Readers for the raw inputs: landing lines, text files and encoded corpora."""
