"""Reference implementations ("twins") of the queries, in DuckDB SQL over the source tables.

Each is stored next to its query as `sql/<query name>.sql`. It is written for clarity and shares no
code with the Spark job, so tests can compare the two results. Shared definitions are in
`fragments/`: `{{name}}` includes one, and `{{name: text}}` also substitutes `text` for its `$1`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_FRAGMENTS_DIR = Path(__file__).parent / "fragments"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?::\s*([^{}]*))?\}\}")


def expand_fragments(sql: str) -> str:
    """Recursively expand the fragment includes in `sql`."""

    def render_fragment(match: re.Match[str]) -> str:
        template = (
            (_FRAGMENTS_DIR / f"{match[1]}.sql").read_text(encoding="utf-8").strip()
        )
        return expand_fragments(template.replace("$1", match[2] or ""))

    return _INCLUDE_PATTERN.sub(render_fragment, sql)


def get_equivalent_sql(query: Callable[..., object]) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        expand_fragments(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )
