"""Registry for looking up queries and jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyline.plans import (
    baskets,
    customers,
    dashboard,
    loading,
    orders,
    predictions,
    profiles,
    reports,
    skus,
    streams,
    trends,
)

MODULES = (
    loading,
    reports,
    dashboard,
    profiles,
    customers,
    trends,
    orders,
    skus,
    baskets,
    predictions,
    streams,
)

# A plan is any public function in these modules whose first parameters are (spark, data_dir).
PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
