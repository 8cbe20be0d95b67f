"""Quoting helpers for the few statements that require raw SQL: table and view DDL."""


def quote_identifier(*parts: str) -> str:
    """Quote each part with backticks and join them into a qualified identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(text: str) -> str:
    """Quote a string literal, escaping the brace to prevent Spark's ``${variable}`` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )
