"""Credit-risk pipelines on Spark, from CSV ingestion to application scoring and explanations."""

__version__ = "0.1.0"
