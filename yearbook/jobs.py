"""Job registry for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from yearbook.plans.analysis import comparisons, modelling
from yearbook.plans.assembly import raw_files, wide_sources
from yearbook.plans.fetch import decoding, ingest, monitoring
from yearbook.plans.links import discovery
from yearbook.plans.panel import documentation, exports, upkeep, validation, views, wide
from yearbook.plans.runs import single, staged
from yearbook.plans.series import alignment, profiles, revisions
from yearbook.streaming import links, observations, responses

_MODULES = (
    *(single, staged),
    *(ingest, decoding, monitoring),
    *(alignment, revisions, profiles),
    *(raw_files, wide_sources),
    *(views, documentation, validation, upkeep, exports, wide),
    discovery,
    *(comparisons, modelling),
    *(responses, observations, links),
)

# A job is any public function defined in these modules whose first parameters are `spark, data_dir`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
