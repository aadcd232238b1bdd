"""Turn forum posts and their comment threads into clean, NLP-ready tables with Spark."""

__version__ = "0.1.0"
