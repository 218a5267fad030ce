"""Operators that prepare text for training language models.

Each module holds one operator on a table of documents or pages; ``jobs`` runs
them over whole tables. Words are runs of characters other than ASCII white
space, and lower-casing touches A to Z only, so results do not depend on a
locale or a Unicode version.
"""
