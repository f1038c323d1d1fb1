"""pushtrail: analytics over the activity feed of a source-code hosting site, on Spark.

The library turns one raw event feed into typed tables, attributes every commit
to the push that delivered it, keeps hourly commit and per-file-extension change
statistics, and publishes them as appended or upserted documents.  Every job is a
plain function from DataFrames to DataFrames, so the same code serves batch
backfills and Structured Streaming micro-batches.

Layout:

- ``functions``: column expressions (repository key, hour key, file extension, ...).
- ``sources``: readers for the feed and the typed topic tables, batch or stream.
- ``operators``: routing, decoding, attribution, statistics and analytics.
- ``sinks``: topic, document-index and document-store writers.
- ``streaming``: stateful and micro-batch versions of the jobs.
- ``plans``: end-to-end jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
