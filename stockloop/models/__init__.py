"""Fitted models and planning estimates. All are fitted by Spark aggregations or by Spark ML."""

# Spark ML estimators require an iteration limit. This one lets them run until convergence.
UNBOUNDED_MAX_ITER = 2**31 - 1
