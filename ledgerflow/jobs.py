"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerflow.models import churn, forecast, recommendations, risk, segments
from ledgerflow.plans.currency import rates
from ledgerflow.plans.games import activity
from ledgerflow.plans.loading import feeds, previews, runs, storage
from ledgerflow.plans.players import anomalies, engagement, history, money
from ledgerflow.plans.quality import batches, fields, files, integrity, profiles
from ledgerflow.plans.reporting import reports, summary
from ledgerflow.streaming import monitors, running_summary, upserts

_MODULES = (
    feeds,
    runs,
    previews,
    storage,
    summary,
    reports,
    rates,
    files,
    fields,
    batches,
    integrity,
    profiles,
    money,
    engagement,
    history,
    anomalies,
    activity,
    running_summary,
    upserts,
    monitors,
    churn,
    segments,
    recommendations,
    forecast,
    risk,
)

# A job is any public function defined in these modules whose first two parameters are spark and data_dir.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
