"""Learned, factorised and pooled embeddings of articles, customers and products."""
