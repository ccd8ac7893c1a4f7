"""cartlens: purchase-log analytics and recommendation features on Apache Spark.

Every job is a function from DataFrames to a DataFrame built from built-in
Spark SQL expressions, so Catalyst can prune columns, push filters into the
scan and keep the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
