"""Load packet traces into a warehouse, profile them and analyse their traffic with Spark."""

__version__ = "0.1.0"
