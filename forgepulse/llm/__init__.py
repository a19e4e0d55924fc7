"""Operators for preparing text corpora that train language models.

Each module holds one operator that works on any DataFrame with an identifier and a text column;
``queries`` applies the operators to whole tables of a corpus folder. Nothing else in the library
imports this package.
"""
