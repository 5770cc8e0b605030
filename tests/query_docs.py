"""Helpers for validating query results against the schemas and keys documented in ``docs/queries.md``."""

import re
from pathlib import Path

_TEXT = (Path(__file__).resolve().parents[1] / "docs" / "queries.md").read_text()

# Maps each query name to its documented fields, such as "Columns".
ENTRIES = {
    section.split()[0]: dict(re.findall(r"^- (\w+): (.*)$", section, re.MULTILINE))
    for section in _TEXT.split("\n### ")[1:]
}


def assert_documented_columns(query_name: str, columns: dict[str, str]) -> None:
    assert (
        ", ".join(f"`{column}` {dtype}" for column, dtype in columns.items())
        == ENTRIES[query_name]["Columns"]
    )


def assert_documented_key(
    query_name: str, columns: dict[str, str], rows: list[tuple]
) -> None:
    key_indices = [
        list(columns).index(column)
        for column in re.findall(r"`(\w+)`", ENTRIES[query_name].get("Key", ""))
    ]
    if key_indices:
        assert len({tuple(row[i] for i in key_indices) for row in rows}) == len(rows)
