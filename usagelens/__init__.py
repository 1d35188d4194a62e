"""usagelens: product-usage and account analytics as Spark DataFrame jobs.

Every public job is a plain function from DataFrames (or a table folder) to a
lazy DataFrame, built from Spark's own functions so that Catalyst can prune,
push down and plan it for cluster-scale inputs.
"""

__version__ = "0.1.0"
