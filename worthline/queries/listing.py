"""Registry of built-in queries for the CLI, keyed by name."""

from inspect import getmembers, isfunction

from worthline.queries import (
    bronze,
    due_diligence,
    gold,
    models,
    monitoring,
    peers,
    provider,
    silver,
    steps,
    streams,
    universe,
)

_QUERY_MODULES = (
    *(universe, provider, bronze, monitoring, streams, steps),
    *(silver, gold, peers, models, due_diligence),
)

QUERIES = {
    name: query
    for module in _QUERY_MODULES
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
