"""Preparing text for language-model training: classifying, deduplicating,
mixing, searching and tokenising documents, chats and embeddings.

Each module holds one operator on DataFrames, and a function of
``(spark, tables_dir)`` that applies it to the whole table it is meant for.
"""
