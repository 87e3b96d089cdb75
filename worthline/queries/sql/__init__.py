"""What the queries return, stated again as plain DuckDB SQL, so that tests can compare the two.

Each file holds one ``SELECT`` over the input tables. A line ``-- uses: a, b`` names other files of
this folder whose results it reads. ``$text(column)``, ``$code(column)``, ``$ticker(column)`` and
``$redacted(column)`` stand for the cleaning expressions below.
"""

from __future__ import annotations

import re
from importlib.resources import files

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_CLEAN_TEXT_SQL = f"nullif(regexp_replace(?, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), '')"
_SQL_MACROS = {
    "text": _CLEAN_TEXT_SQL,
    "code": f"upper({_CLEAN_TEXT_SQL})",
    "ticker": f"replace(upper({_CLEAN_TEXT_SQL}), '.', '-')",
    "redacted": f"""regexp_replace(?, 'apikey=[^&''"{_WHITESPACE_PATTERN[1:]}*', 'apikey=***', 'g')""",
}


def has_sql_file(name: str) -> bool:
    """Tell whether there is SQL under this name."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Return a file's SQL, preceded by the files that it uses as common table expressions."""
    steps = ",\n".join(
        f"{step} AS (\n{sql})" for step, sql in _resolve_sql_dependencies(name).items()
    )
    steps = re.sub(
        r"\$(\w+)\((\w+)\)", lambda m: _SQL_MACROS[m[1]].replace("?", m[2]), steps
    )
    return f"WITH {steps}\nSELECT * FROM {name}"


def _resolve_sql_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    steps = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for used in line.split(", "):
            steps |= _resolve_sql_dependencies(used)
    return steps | {name: sql}
