"""Preparing text for language-model training: quality, duplicates, privacy, encoding, packing.

Every module offers one operation as a function of DataFrames;
``edustats.llm.queries`` binds them to a folder of stored tables.
"""
