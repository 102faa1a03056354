"""tickwatch: outlier detection and reporting for keyed time series on Spark."""

__all__ = []
