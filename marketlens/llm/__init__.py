"""Operators for preparing language-model training data, used by no other part of the library."""
