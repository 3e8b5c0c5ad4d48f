"""Reusable, domain-agnostic ``DataFrame -> DataFrame`` operators.

Keys, measures and thresholds are parameters. Each operator handles data skew from hot keys, as
described in its docstring.
"""
