"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from evalframe.plans import (
    comparison,
    datasets,
    formatting,
    handover,
    jobs,
    judge_calls,
    scores,
    scoring,
    streams,
    sweeps,
    training,
)

_QUERY_MODULES = (
    jobs,
    datasets,
    handover,
    scoring,
    formatting,
    training,
    scores,
    comparison,
    sweeps,
    judge_calls,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
