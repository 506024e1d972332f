"""An operational data store for a student information system, built on Spark."""

__version__ = "0.1.0"
