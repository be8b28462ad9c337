"""Relational operators over DataFrames: conform, keys, quality, events, measures, views."""
