"""Prediction and scoring models trained on historical trips.

Models with a parameter per rider or route are large, so they are represented as DataFrames: fitted by aggregation,
saved as Parquet and applied by joins. Sums use integers to keep results deterministic.
"""
