"""Feature preparation, model training, evaluation and explanation on Spark."""
