"""Preparation of text corpora for training language models.

Every operator takes DataFrames and returns a DataFrame; the functions taking
``(spark, folder)`` apply one to the tables of a folder.
"""
