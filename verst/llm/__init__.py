"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and, last, a job that
takes ``(spark, root)`` and applies the operator to a whole table under
``root``. Nothing else in ``verst`` imports this package.
"""
