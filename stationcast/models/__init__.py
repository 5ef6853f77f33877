"""Spark ML forecasting models: training, time-series validation, run tracking and model promotion."""
