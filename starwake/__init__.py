"""Version history, labels and star trends for code repositories, built on Apache Spark."""

__version__ = "0.1.0"
