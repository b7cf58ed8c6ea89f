"""Tipping analysis of taxi trips on Apache Spark.

Reads trip batches whose column types drift over time, cleans them, labels
them from a pickup-zone lookup, and computes tip statistics per zone, hour
and borough: trip-weighted and hour-balanced zone rankings, borough means,
histograms, quantiles, data-quality reports, streaming updates, a tip model
and zone clusters. Every step is a DataFrame transformation planned by
Catalyst; see the README for the module map.

The named analyses live in :mod:`tipscope.plans.queries` (each takes a
session and a dataset folder), the jobs that write rankings in
:mod:`tipscope.plans.jobs`, and the streams in :mod:`tipscope.streaming.tips`.
"""

from tipscope.sources.layout import TripDataset

__all__ = ["TripDataset"]
