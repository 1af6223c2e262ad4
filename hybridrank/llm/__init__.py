"""Operators for preparing language-model training data, and the jobs that apply them to a corpus.

Nothing outside this subpackage imports it.
"""
