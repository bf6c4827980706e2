"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames and, at its end, the job that
applies it to the corpus tables (``job(spark, data_dir) -> DataFrame``).
"""
