"""Quoting and escaping of Spark SQL identifiers and string literals."""

from __future__ import annotations


def quoted(name: str) -> str:
    """Quote a single identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_table_name(name: str) -> str:
    """Quote each part of a qualified name such as ``dataset.table``."""
    return ".".join(quoted(part) for part in name.split("."))


def sql_string_literal(value: str | None) -> str:
    """Return an escaped string literal for statements that cannot be parameterized, such as DDL."""
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
