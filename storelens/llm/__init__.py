"""Operators for preparing language-model training data.

Each module holds one operator that takes DataFrames and returns a
DataFrame, and a thin query function ``(spark, folder)`` that applies it to
the tables ``documents``, ``pages``, ``embeddings``, ``benchmark`` and
``labels`` in one folder.
"""
