"""trackflow: GPS trajectory loading, labelling and analytics on Spark.

The library turns trees of raw track files into typed user, activity and
trackpoint tables, attaches transport-mode labels, audits them and answers
questions about the trajectories.  Every job is a function from DataFrames to
a DataFrame, so Catalyst plans the whole job and the work spreads over the
cluster.
"""

__version__ = "0.1.0"
