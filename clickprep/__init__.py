"""Build click-prediction training sets from ad view and click logs with Spark."""

__version__ = "0.1.0"
