"""pyspark.ml estimators and models that can be saved and reloaded."""
