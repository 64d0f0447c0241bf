"""Job registry. A job is a public function that takes a session first and returns a DataFrame."""

import inspect
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse.models import churn, conversion, forecast, segments
from tallyhouse.names import refresh, scans
from tallyhouse.nps import load, score
from tallyhouse.plans import daily, drills, intake, summaries, upkeep
from tallyhouse.prices import bars, history, indicators, loads
from tallyhouse.sessions import (
    activity,
    attribution,
    audits,
    breakdowns,
    channels,
    estimates,
    extracts,
    facts,
    revenue,
)
from tallyhouse.sources import jdbc
from tallyhouse.streaming import loads as load_streams
from tallyhouse.streaming import sessions as session_streams

_MODULES = (
    *(
        channels,
        revenue,
        activity,
        attribution,
        facts,
        audits,
        estimates,
        breakdowns,
        extracts,
    ),
    *(bars, loads, history, indicators, scans, refresh, load, score, jdbc),
    *(intake, summaries, daily, upkeep, drills, load_streams, session_streams),
    *(conversion, churn, segments, forecast),
)


def _discover_jobs(module: ModuleType) -> Iterator[Callable[..., DataFrame]]:
    for name, member in vars(module).items():
        is_module_function = (
            inspect.isfunction(member) and member.__module__ == module.__name__
        )
        if is_module_function and not name.startswith("_"):
            if list(inspect.signature(member).parameters)[:1] == ["spark"]:
                yield member


JOBS = {job.__name__: job for module in _MODULES for job in _discover_jobs(module)}
