"""Preparing text and embeddings for training language models.

Each module holds one operator: it takes DataFrames, returns DataFrames, and keeps its
working tables under ``spark.checkpoint.dir``. A function named ``<name>_job(spark,
folder)`` runs the operator over the tables in ``folder``.
"""
