"""quarry: batch analytics for trip feeds, census-style records and vector tables on Spark.

Every operator is a function from DataFrame (or Column) to DataFrame (or Column),
so jobs compose with ``DataFrame.transform`` and leave planning to Catalyst.

Packages:

- ``quarry.sources``   Parquet/CSV readers and writers, inline lookups, named views.
- ``quarry.functions`` Column expressions: trip enrichment, exact measures, UDF tiers.
- ``quarry.operators`` DataFrame operators: cleaning, joins, ranking, layout,
  vectors, features, models and curve metrics.
- ``quarry.plans``     Ready-made jobs over a folder of tables, one per report.
- ``quarry.streaming`` Structured Streaming versions of the trip and gradient jobs.
"""

__version__ = "0.1.0"
