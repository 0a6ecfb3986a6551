"""Preparing text corpora and embeddings for model training, as Spark jobs."""
