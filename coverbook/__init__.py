"""Premium, reconciliation and customer analytics for an insurer, written as Spark jobs."""

__version__ = "0.1.0"
