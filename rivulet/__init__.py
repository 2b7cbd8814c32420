"""Event-stream analytics on Spark DataFrames: windows, rankings, running values, stream joins,
sequence patterns, late data, audits, and the readers and writers around them."""

__version__ = "0.1.0"
