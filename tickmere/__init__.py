"""Tickmere: a market-data lake on Spark.

It collects per-ticker feeds, lands them as CSV, loads each file once into string-typed raw tables and
serves typed views and analyses on top. This module exports the API for collecting data and maintaining
a lake; :mod:`tickmere.jobs` exports the jobs that run on tables.
"""

import sys

from pyspark import cloudpickle

from tickmere.lake.layout import Lake
from tickmere.lake.standing import load_landed_files, standing_load
from tickmere.lake.update import resume, update
from tickmere.plans.collection.collector import Collector
from tickmere.plans.collection.own_feeds import collect_grids, collect_typed
from tickmere.session import build_session
from tickmere.sources.calls import CallPolicy
from tickmere.sources.prices import WithBars, store_bars
from tickmere.sources.stored import StoredTable
from tickmere.sources.vendors import LiveVendor

__all__ = [
    "CallPolicy",
    "Collector",
    "Lake",
    "LiveVendor",
    "StoredTable",
    "WithBars",
    "build_session",
    "collect_grids",
    "collect_typed",
    "load_landed_files",
    "resume",
    "standing_load",
    "store_bars",
    "update",
]

# The few Python helpers that run inside tasks are pickled by value, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
