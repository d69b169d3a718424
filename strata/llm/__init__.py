"""Operators that clean, filter and mix text corpora for training language models.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out) and one query function of (spark, data_dir) that applies it,
with production parameters, to the whole ``documents`` table.
"""
