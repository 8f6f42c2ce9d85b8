"""Training-data operators: filtering, deduplication, decontamination, tokens and sharding.

Each module holds one operator. It takes a DataFrame of texts or vectors and returns a
DataFrame; a function ending in ``_job`` applies it to the tables of a data folder.
"""
