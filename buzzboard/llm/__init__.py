"""Preparing text corpora for language-model training.

Each module holds one operation: a general operator on DataFrames and, where the
operation is also offered as a job, a function of ``(spark, data_dir)`` that applies it
to the whole ``documents``, ``pages`` or ``embeddings`` table.
"""
