"""Key profiling and lookup-table discovery on Spark."""

__version__ = "0.1.0"
