"""Look up the reference SQL for registered queries."""

import importlib
import importlib.util

from powermarket.queries.registry import all_queries


def get_sql_by_query() -> dict[str, str]:
    """Map each query name to the matching uppercase constant in its sibling ``_sql`` module, if defined."""
    statements = {}
    for name, query in all_queries().items():
        module_name = f"{query.__module__}_sql"
        module = (
            importlib.import_module(module_name)
            if importlib.util.find_spec(module_name)
            else None
        )
        if hasattr(module, name.upper()):
            statements[name] = getattr(module, name.upper())
    return statements
