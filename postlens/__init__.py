"""postlens: Spark-native analytics for short public posts.

Batch reports, lexicon sentiment, political-content and sentiment classifiers,
archive ingestion and live trend windows, all expressed as DataFrame / SQL /
Spark ML / Structured Streaming plans.

Layout:

- ``functions``  column expressions (text cleaning, time parsing, lexicon scoring)
- ``sources``    readers and writers (parquet tables, JSON archives, capture CSV, TSV)
- ``operators``  DataFrame -> DataFrame building blocks (filters, reports, joins)
- ``ml``         Spark ML pipelines for the political and sentiment classifiers
- ``streaming``  Structured Streaming jobs over relay wire lines
- ``plans``      end-to-end jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
