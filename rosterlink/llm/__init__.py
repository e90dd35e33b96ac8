"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. Spark handles partitioning, shuffles and joins;
text processing runs inside tasks, on Arrow batches sliced to a few megabytes. Texts are never
truncated, so task memory scales with the longest single text rather than with the corpus size.
"""
