"""Registry of runnable jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from liftlog.jobs import (
    exports,
    insights,
    labels,
    loads,
    quality,
    reports,
    streams,
    views,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (loads, exports, labels, quality, views, reports, insights, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
