"""Feature preparation, classifiers and hyperparameter tuning, built on ``pyspark.ml``."""
