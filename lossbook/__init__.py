"""Group-insurance experience and utilization reporting on Apache Spark."""

__version__ = "0.1.0"
