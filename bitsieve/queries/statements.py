"""Reference DuckDB SQL for the expected query results, over views named after the tables.

The statements share no code with the library: they implement hashing, sizing, insertion and probing
independently. ``$name`` is a placeholder for the CTEs in ``shared_sql/name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """The complete statement in a file such as ``audits/hit_matrix``, less its ``.sql``."""
    return expand_fragments(files(__package__).joinpath(f"{name}.sql").read_text())


def expand_fragments(sql: str) -> str:
    """Replace each ``$name`` placeholder with its shared SQL fragment."""
    return re.sub(
        r"\$(\w+)", lambda match: f"\n{load_statement(f'shared_sql/{match[1]}')}", sql
    )
