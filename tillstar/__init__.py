"""tillstar: a retail sales warehouse on Spark.

Cleanses raw till transactions and product master data, enriches sales with
product, supplier and store attributes, loads a seven-table star schema in
batch, incrementally or as a stream, checks its keys and domains, and answers
OLAP questions over it. Everything is expressed with the DataFrame, Spark SQL
and Structured Streaming APIs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
