"""Functions that return a Spark ``Column``."""
