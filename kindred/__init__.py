"""Rating analytics and neighbourhood recommendation on Spark."""

__version__ = "0.1.0"
