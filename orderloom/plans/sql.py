"""Plain SQL equivalents of the plans, for DuckDB with the input tables registered as views.

A statement includes another as a CTE with the directive `-- uses: name`, or `-- uses: name(rows=some_table)` if the
dependency has placeholders such as `{rows}`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (\w+)(?:\((.*)\))?$", re.MULTILINE)


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def render_statement(name: str, **tables: str) -> str:
    """Render `<name>.sql`, substituting `tables` for its placeholders and inlining its dependencies as CTEs."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for placeholder, table in tables.items():
        sql = sql.replace(f"{{{placeholder}}}", table)
    ctes = [
        f"{dependency} AS MATERIALIZED (\n{render_statement(dependency, **dict(re.findall(r'(\w+)=(\w+)', args)))})"
        for dependency, args in _USES_PATTERN.findall(sql)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n" if ctes else sql
