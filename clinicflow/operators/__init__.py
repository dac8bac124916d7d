"""Batch operators, one module per business area.

Beside the modules lie reference queries in DuckDB SQL (``<name>.sql``) that
state what several operators return over the same tables; the test suite
compares the operators with them.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference query ``<name>.sql`` stored beside the operators."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
