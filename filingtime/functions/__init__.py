"""Reusable column expressions shared by operators and jobs.

Building each node of a ``Column`` requires a JVM call, so large constant expressions are memoized
with ``functools.cache``, both here and in the operators.
"""
