"""Reference implementations of the named queries in DuckDB SQL.

They favor clarity over performance, and the tests compare the Spark results against them. Each
package stores its definitions in ``sql/<name>.sql``. A file declares its dependencies in a comment
line ``-- uses: first, second`` and can then query them as tables. With
``-- uses: other as first``, ``other`` overrides ``first`` in all subsequent definitions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from importlib import resources

from lossbook.catalog import QUERY_PACKAGES

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlDefinitions:
    """Registry of the SQL files in the given packages, keyed by name."""

    def __init__(self, packages: Iterable[str] = QUERY_PACKAGES):
        self._texts = {
            file.name.removesuffix(".sql"): file.read_text("utf-8")
            for package in packages
            for file in resources.files(package).joinpath("sql").iterdir()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build the SQL for ``name`` with its dependencies as CTEs. Each source table needs a view of the same name."""
        ctes: dict[str, str] = {}
        self._add_step(name, name, ctes)
        cte_sql = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        return f"WITH {cte_sql}\nSELECT * FROM {name}"

    def _add_step(self, name: str, alias: str, ctes: dict[str, str]) -> None:
        if alias in ctes:
            return
        for directive in _USES_PATTERN.findall(self._texts[name]):
            for dependency in directive.split(", "):
                dependency_name, _, dependency_alias = dependency.partition(" as ")
                self._add_step(
                    dependency_name, dependency_alias or dependency_name, ctes
                )
        ctes[alias] = self._texts[name]
