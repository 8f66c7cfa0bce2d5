"""ledgerlens: data-quality assessment, cleaning and star-schema building on Spark.

The library is a set of DataFrame-in, DataFrame-out operators (``operators``),
column expressions (``functions``), table readers and writers (``sources``),
ready-made jobs over a six-table marketplace export (``plans``) and
Structured Streaming jobs (``streaming``).
"""

__version__ = "0.1.0"
