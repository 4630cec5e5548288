"""reviewlake: review analytics and recommendation as Spark DataFrame jobs.

Subpackages:

- ``sources``: explicit schemas, table readers and writers (Parquet, CSV).
- ``functions``: column expressions (text cleaning, vote parsing, seeded
  hashes, scoring arithmetic) that stay inside the JVM.
- ``operators``: DataFrame-in, DataFrame-out building blocks (cleaning,
  features, profiling, sentiment, text similarity, scoring, training,
  recommendation, evaluation, ordering helpers).
- ``plans``: end-to-end jobs over a folder of tables, one per query.
- ``streaming``: Structured Streaming jobs over the interaction feed.
"""

__version__ = "0.1.0"
