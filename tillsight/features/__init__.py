"""Preprocessing steps implemented as `pyspark.ml` stages, and the pipelines that chain them for each table."""
