"""Clients for language models and embedders. They are pickled and called inside Spark tasks."""
