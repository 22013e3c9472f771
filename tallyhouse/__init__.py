"""Count lines and words, and move text, messages and accounts into a warehouse, on Spark."""

__version__ = "0.1.0"
