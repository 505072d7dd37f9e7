"""statlake: curated ingestion, efficiency aggregates and cost analytics on Spark.

Subpackages:
    sources    readers and writers (Parquet tables, landed CSV text, sinks)
    functions  column expressions (exact ratios, tag presence, categories)
    operators  DataFrame-to-DataFrame building blocks
    plans      end-to-end jobs, one per report or table
    streaming  Structured Streaming jobs over arriving files
"""

__version__ = "0.1.0"
