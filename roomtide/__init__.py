"""Hotel demand panels and per-hotel demand models on Spark."""

__version__ = "0.1.0"
