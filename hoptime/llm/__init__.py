"""Training-data preparation: deduplication, filters, packing, token files and search.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to stored tables.
"""
