"""Operators for preparing text corpora: secret scans, quality filters, language
models, deduplication, source mixing, byte-level BPE and WARC archives.

Every module has general operators that take DataFrames and column names, and one
job that applies them to the tables of a data folder.
"""
