"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries are self-contained: intermediate outputs, such as a feature table or a model, are written
to a new scratch directory. To keep those outputs, run the jobs in ``riskframe.jobs``.
"""
