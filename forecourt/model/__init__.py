"""The dimensional model of the fuel market: conformed feeds, dimensions, facts and marts.

Every function is a lazy transformation of DataFrames. ``model.tables.MarketModel`` wires them together.
"""
