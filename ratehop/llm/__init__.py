"""Operators that prepare text for training language models.

Each module holds one operator with its own interface and a job ``(spark, tables_dir)``
that applies it to a whole table of documents or conversations.
"""
