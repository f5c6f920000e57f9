"""Dialect-specific SQL syntax that Spark does not generate itself."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

_IDENTIFIER_PART_PATTERN = re.compile(r'"((?:[^"]|"")*)"|`((?:[^`]|``)*)`|([^.]+)')


@dataclass(frozen=True)
class SqlDialect:
    """Syntax for identifiers, literals, row offsets and table renames. Defaults to ANSI SQL."""

    quote: str = '"'
    fold: Callable[[str], str] = str.upper
    one_row_after: str = "OFFSET {} ROWS FETCH FIRST 1 ROWS ONLY"
    rename: str = "ALTER TABLE {old} RENAME TO {bare}"
    backslash: str = "\\"

    @staticmethod
    def of(url: str) -> SqlDialect:
        """Return the dialect for a JDBC URL."""
        return _DIALECTS.get(url.lower().split(":")[1], SqlDialect())

    def quoted(self, *parts: str) -> str:
        """Quote a simple or qualified identifier, preserving its case."""
        quote_char = self.quote
        return ".".join(
            quote_char + part.replace(quote_char, quote_char * 2) + quote_char
            for part in parts
        )

    def table(self, *parts: str) -> str:
        """Quote a table name, case-folding regular identifiers and keeping other parts verbatim."""
        is_regular = re.compile(r"[A-Za-z]\w*", re.ASCII).fullmatch
        return self.quoted(
            *[self.fold(part) if is_regular(part) else part for part in parts]
        )

    def parts(self, table: str) -> list[str]:
        """Split a SQL table name into its identifiers, as the database stores them."""
        return [
            double_quoted.replace('""', '"')
            or backticked.replace("``", "`")
            or self.fold(unquoted)
            for double_quoted, backticked, unquoted in _IDENTIFIER_PART_PATTERN.findall(
                table
            )
        ]

    def literal(self, value: int | str | datetime) -> str:
        """Format a value as a SQL literal for use in a predicate."""
        if isinstance(value, int):
            return str(value)
        return "'" + str(value).replace("\\", self.backslash).replace("'", "''") + "'"

    def renaming(self, old_name: str, new_name: str) -> str:
        """Build the statement that renames a table within its schema."""
        return self.rename.format(
            old=old_name, new=new_name, bare=self.quoted(self.parts(new_name)[-1])
        )


_DIALECTS = {
    "derby": SqlDialect(rename="RENAME TABLE {old} TO {bare}"),
    "mysql": SqlDialect(
        "`", str, "LIMIT 1 OFFSET {}", "RENAME TABLE {old} TO {new}", "\\\\"
    ),
    "postgresql": SqlDialect(fold=str.lower),
}
