"""kestrel: Spark DataFrame jobs for social-network, contact-tracing, shop and clustering data.

Every operator is a plain function from DataFrames to a DataFrame. Operators never create a
session and never name a path of their own; jobs in ``kestrel.plans`` take paths as arguments.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
