"""Preparing text corpora for language-model training: cleaning, deduplication, tokenizing and packing.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of tables. Rows are read in partitions, and nothing that grows with
the corpus passes through the driver.
"""
