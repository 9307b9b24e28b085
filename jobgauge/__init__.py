"""Job-market analytics on Spark: ingest adverts, add their page text, tag skills, report demand."""

__version__ = "0.1.0"
