"""Per-region forecasting models on the monthly series.

Linear trend and nearest neighbours are pure Spark expressions (regression
aggregates and bounded window arrays).  The random forest and the recurrent
network run as grouped pandas functions, one region per group, in parallel
on the executors.  All models take ``train`` rows ``(region, month_index, t,
actual)`` and ``points`` rows (see :func:`model_points`) and return the
points with ``model`` and ``prediction`` added.
"""
