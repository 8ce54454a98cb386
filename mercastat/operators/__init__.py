"""Statistical methods as Spark operators.

Operators take DataFrames and column names and contain no marketplace-specific logic. Those with a ``by``
argument compute results for all segments in a single call.
"""
