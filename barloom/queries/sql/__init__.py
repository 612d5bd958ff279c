"""Reference implementations of the queries in plain DuckDB SQL, not optimised for scale.

The tests compare each Spark query with the SQL statement of the same name. A statement declares
its dependencies with a directive such as ``-- uses: merged_bars as raw_bars, technical_dataset``.
"""

import re
from importlib.resources import files

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load a statement with its dependencies as CTEs, ready to run on views of the input tables."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    dependencies = [
        item.split(" as ")
        for line in _USES_DIRECTIVE_PATTERN.findall(sql)
        for item in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{names[-1]} AS (\n{load_statement(names[0])})" for names in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
