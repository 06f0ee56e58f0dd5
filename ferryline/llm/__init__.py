"""Training data preparation for language models: filtering, deduplication, search and packing.

Nothing else in Ferryline depends on this package. ``queries`` applies each operator to a folder of
tables.
"""
