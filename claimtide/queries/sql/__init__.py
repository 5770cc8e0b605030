"""Reference implementations of the queries, in plain DuckDB SQL over the input tables.

Each query module has a folder here, and ``shared`` holds common subqueries. The tests compare each query with its
reference SQL. The SQL is written for clarity, not for scale, and is independent of the Spark code. In a file, ``$name``
expands to the contents of ``name.sql`` in parentheses.
"""

from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from string import Template


def names() -> list[str]:
    """Return the sorted names of all queries and shared subqueries."""
    return sorted(_list_sql_files())


def get_sql_statement(name: str) -> str:
    """Return the SQL for ``name`` with all placeholders recursively expanded."""
    template = Template(_list_sql_files()[name].read_text())
    return template.substitute(
        {
            placeholder: f"(\n{get_sql_statement(placeholder)})"
            for placeholder in template.get_identifiers()
        }
    )


@cache
def _list_sql_files() -> dict[str, Traversable]:
    folders = [entry for entry in resources.files(__name__).iterdir() if entry.is_dir()]
    files = [
        file
        for folder in folders
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    ]
    return {file.name.removesuffix(".sql"): file for file in files}
