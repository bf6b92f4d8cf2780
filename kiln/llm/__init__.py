"""Preparation of training corpora: duplicates, filters, search, mixing and packing.

Each module holds one operator that takes and returns DataFrames.  ``queries``
applies them with production settings to the tables of a folder.
"""
