"""Analyses built on the model: match suggestions, clusters and statistical estimates.

The results are advisory and do not feed back into the published fact tables.
"""
