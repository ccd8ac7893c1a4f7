"""Preparing text for training language models, as Spark jobs over documents and web pages."""
