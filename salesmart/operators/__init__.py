"""Generic, spec-driven DataFrame operators.

Each operator is a lazy ``DataFrame -> DataFrame`` function that takes column
names and specs as arguments; none of them knows the sales tables.
"""
