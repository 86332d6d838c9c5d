"""Batch applications for ``spark-submit``; each takes input and output locations."""
