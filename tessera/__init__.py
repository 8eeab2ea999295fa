"""tessera: DataFrame operators and ready-made analyses on Apache Spark.

Generic building blocks live in ``sources`` (readers, payload flattening,
sinks), ``functions`` (Column expressions), ``operators`` (profiles,
statistics, time series, keyed merges) and ``streaming`` (Structured
Streaming jobs).  The ``plans`` package composes them into the analyses:
job market, weather, bank churn, network flows, loans, currency
conversion, ticket sales and delimited-file profiling.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
