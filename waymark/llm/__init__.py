"""Preparing text and vectors for training language models.

Each module holds one operator as DataFrame functions; ``jobs`` applies them to the
tables of a folder.  Nothing outside this subpackage imports it.
"""
