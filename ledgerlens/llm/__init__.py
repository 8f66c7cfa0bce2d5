"""Operators that prepare text for model training, on Spark.

Each module holds one operator with its own interface; ``queries`` applies them
to the ``documents`` and ``embeddings`` tables with production parameters.
Nothing else in the library imports this subpackage.
"""
