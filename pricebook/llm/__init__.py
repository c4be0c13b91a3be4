"""Preparing a text corpus for language-model training: cleaning, deduplication, mixing and
tokenization as Spark jobs over a table of documents."""
