"""bunna: Spark-native analytics for the daily trade reports of a coffee exchange.

The library turns landed report workbooks into a bronze table of text lines, cleans
them into a typed silver table with one winning line per symbol and trade day,
computes gold statistics over calendar, symbol and warehouse dimensions, builds a
daily feature store per symbol, tunes and fits one elastic-net price model per
symbol and scores prediction requests.  Every step is a DataFrame job that runs
all symbols at once.

Layout:

* ``bunna.sources``   reading tables and decoding report workbooks
* ``bunna.functions`` column expressions: parsing, calendar encodings
* ``bunna.operators`` DataFrame -> DataFrame building blocks
* ``bunna.plans``     the named jobs, each a function of ``(spark, data_dir)``
* ``bunna.streaming`` Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
