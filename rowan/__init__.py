"""rowan: ratings -> profiles -> per-item forests -> scoring and recommendations, on Spark.

The package turns raw rating events, viewer demographics and a title catalog into
sparse user profiles and per-item training sets, trains forests, k-means and linear
models with MLlib, exports them as plain versioned tables, and scores batches or
streams of profiles from those tables with built-in Spark expressions.

Layout:

* ``rowan.sources``    readers and writers: Parquet tables, text formats, LIBSVM,
                       the versioned table store.
* ``rowan.functions``  column-level codecs (profile text, two-decimal rounding,
                       LIBSVM lines, model keys, vectors).
* ``rowan.operators``  DataFrame -> DataFrame building blocks (cleaning, features,
                       training sets, forest records, scoring, ranking).
* ``rowan.plans``      end-to-end jobs; each takes ``(spark, folder)`` and returns a
                       DataFrame.
* ``rowan.streaming``  Structured Streaming jobs (request scoring, profile store).
"""

__all__ = ["layout", "session"]
