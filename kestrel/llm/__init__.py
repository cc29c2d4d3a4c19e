"""Operators that prepare a text corpus for language-model training, each a set of Spark jobs.

Every module holds one operator with a general interface (DataFrames in, DataFrames out) and a thin
function of (spark, tables_dir) that applies it to a whole table. ``corpus_pipeline.py`` at the top of
the repository chains five of them.
"""
