"""Turn raw, heavily imbalanced transaction exports into model-ready datasets with Spark."""

__version__ = "0.1.0"
