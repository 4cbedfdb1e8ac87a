"""Operators for preparing training data: mixing, deduplication, scoring, search, formatting and packing.

Each module holds one operator with a general interface. ``queries`` applies
them to the tables of a folder with production parameters.
"""
