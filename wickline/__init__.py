"""Apache Spark pipelines that transform market quotes into ticks, bars and monitoring metrics."""

__version__ = "0.1.0"
