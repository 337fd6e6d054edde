"""ladle: loyalty, order and delivery analytics on Spark DataFrames.

Sub-packages:

* ``ladle.sources``   declared schemas, typed loading and publishing of tables
* ``ladle.functions`` column expressions shared by the operators (cleaning rules,
  delivery predicates, date buckets, exact rounding)
* ``ladle.operators`` DataFrame -> DataFrame analytics (loyalty, orders, delivery,
  toppings, data quality, approximate answers, graphs, models)
* ``ladle.plans``     jobs that read the tables from a folder, run operators and
  publish results; one function per job taking ``(spark, data_dir)``
* ``ladle.streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
