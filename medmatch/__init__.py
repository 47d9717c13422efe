"""medmatch: Spark jobs for matching consultation requests with expert doctors.

The package cleans delimited exports of orders, feedback and doctor profiles,
segments and filters Chinese text, scores document similarity with TF-IDF,
trains and applies word vectors, turns feedback into ratings for
collaborative filtering with ALS, and measures the results with error and
ranking metrics.  Every operator is a function from DataFrames to DataFrames;
whole jobs that read a folder of tables live in :mod:`medmatch.plans`.
"""

__all__ = ["session"]
