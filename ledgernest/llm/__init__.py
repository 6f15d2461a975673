"""Preparing text for language models: formatting, filtering, deduplicating, packing and storing.

Every module is one operation over DataFrames; nothing else in the library
depends on this subpackage.
"""
