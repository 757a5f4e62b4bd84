"""Customer analytics and machine learning over Spark DataFrames.

Order facts become customer, category and time-window features; the features are
prepared (imputed, scaled, split, rebalanced); models are fitted and scored; and
results, metrics and explanations come back as DataFrames.  Every job is written
with the DataFrame API so Catalyst plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
