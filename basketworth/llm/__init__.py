"""Preparation of text for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them with their production settings to the tables of a data folder.
"""
