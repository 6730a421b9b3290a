"""riskframe: credit-risk table profiling, feature building, rebalancing,
classification and evaluation as Spark DataFrame jobs.

Modules
-------
functions   column expressions (decimal parsing, keyed uniform draws, ratios)
sources     table loading, raw score/positive-id line parsing, report sinks
operators   reusable DataFrame operators (history roll-ups, profiling,
            sampling, features, ranking, metrics, neighbours, models)
plans       the named jobs: each takes (spark, data_dir) and returns a DataFrame
streaming   incremental and streaming maintenance of counts and profiles
"""

__version__ = "0.1.0"
