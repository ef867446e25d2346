"""joinloom: keyed view/click stream and changelog joins on Spark.

The library turns record logs (append-only event streams and changelog
topics of upserts and tombstones) into joined results, in batch with the
DataFrame API and continuously with Structured Streaming:

* ``operators`` holds the joins and per-key ordered computations as plain
  functions from DataFrames to a DataFrame;
* ``sources`` reads and validates topic tables and raw binary log captures;
* ``functions`` holds the column expressions shared by the operators;
* ``plans`` holds the named jobs, each a function of ``(spark, source_dir)``
  that reads the topic tables in ``source_dir``, writes its result folder
  and returns the result;
* ``streaming`` holds the continuously running, checkpointed variants.
"""

__version__ = "0.1.0"
