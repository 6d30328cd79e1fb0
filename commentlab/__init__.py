"""Spark text features and sentiment classifiers for large forum comment datasets."""
