"""Text classifiers with ``pyspark.ml`` pipelines: distributed feature stages and models."""
