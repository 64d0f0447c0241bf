"""Session analytics and safe table loads on Apache Spark."""

__version__ = "0.1.0"
