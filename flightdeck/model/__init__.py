"""Delay classifier: labels, features, split, forests, scoring and evaluation metrics."""
