"""courtline: box-score analytics on Spark.

Clean feeds, per-game metrics, ordered-series features, rosters, standings,
statistical profiles, pooled regression models and per-series forecasts, all
computed for every player, team and season at once with DataFrames.
"""
