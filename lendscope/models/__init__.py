"""Prediction and scoring models. Features are DataFrame aggregations; training uses Spark ML."""
