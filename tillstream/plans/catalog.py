"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstream.plans import (
    inactivity,
    lateness,
    logs,
    messages,
    operations,
    totals,
    windows,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (messages, windows, lateness, totals, inactivity, logs, operations)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
