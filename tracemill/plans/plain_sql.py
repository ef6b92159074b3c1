"""Independent reference implementations of the queries in plain DuckDB SQL.

Statements read each table through a view of the same name. A ``${name}`` placeholder expands to the common table
expressions in ``terms/<name>.sql``, which read packets from the statement's ``scope`` relation,
grouped by its column ``g``.
"""

from importlib.resources import files
from string import Template


def load_sql(package: str, name: str) -> str:
    """Load ``<name>.sql`` from `package` and expand its CTE placeholders."""
    ctes = {
        path.name.removesuffix(".sql"): path.read_text()
        for path in (files(__package__) / "terms").iterdir()
    }
    return Template((files(package) / f"{name}.sql").read_text()).substitute(ctes)
