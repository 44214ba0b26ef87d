"""tidemark: landing folders to typed, quality-checked tables with one current
row per key, on stock Apache Spark (DataFrame, SQL and Structured Streaming).

Start with :mod:`tidemark.plans` for the jobs, :mod:`tidemark.spec` to
describe a dataset and :mod:`tidemark.sinks.warehouse` for where tables live.
"""
