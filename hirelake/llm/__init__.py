"""Preparation of training text: filters, near-duplicate search, mixing and packing.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a corpus folder.
"""
