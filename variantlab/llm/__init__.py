"""Operators for preparing language-model training data at scale.

Each module holds one operator on a documents-like table; ``jobs`` applies them to a
folder of tables with production parameters. Nothing else in the library imports this
sub-package.
"""
