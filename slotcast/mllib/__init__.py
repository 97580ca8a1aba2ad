"""Integration with ``pyspark.ml``: feature vectors, pipeline stages, and validation of any MLlib regressor."""
