"""PySpark jobs that turn raw retail, web, text, graph and chat tables into warehouse models."""

__version__ = "0.1.0"
