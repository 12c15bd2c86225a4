"""Operators for preparing language-model training text on Spark.

Each module holds one operator and the job that applies it to a folder of
tables. ``text_hash``, ``key_filter`` and ``components`` are shared helpers.
"""
