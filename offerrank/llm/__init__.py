"""Preparing text corpora for language models: filtering, de-duplication, formatting, packing.

Every operator takes and returns DataFrames. ``queries`` applies them to the tables of a
folder with production settings.
"""
