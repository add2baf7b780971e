"""Reference SQL statements, in DuckDB's dialect, for validating job output.

Each statement is stored in the ``sql`` directory next to its job. Statements favour clarity over
scalability, using cross joins and day-by-day iteration that the jobs avoid. A statement references
input tables by name and declares dependencies on other statements in a ``-- uses:`` line, where
``a>b`` substitutes statement ``a`` for table ``b``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
# Macros available to statements. The argument must be a column or a parenthesis-free expression.
_WHITESPACE_PATTERN = r"[\pZ\t-\r\x{85}]+"
_SQL_MACROS = {
    "NORMALIZED": (
        "trim(regexp_replace(lower(strip_accents("
        "translate(replace(replace(concat({0}), 'ﬁ', 'fi'), '½', '1⁄2'), '{wide}', '{narrow}')"
        ")), '{space}', ' ', 'g'))"
    ),
    "STRIPPED": "regexp_replace({0}, '^{space}|{space}$', '', 'g')",
    "PESOS": "'$' || replace(format('{{:,}}', CAST(trunc({0}) AS BIGINT)), ',', '.')",
}
# DuckDB lacks Unicode compatibility decomposition, so map the characters used in ads explicitly.
_ASCII_ALPHANUMERICS = [chr(code) for code in range(128) if chr(code).isalnum()]
_ASCII_FOLDING_MAP = {
    **{chr(ord(char) + 0xFEE0): char for char in _ASCII_ALPHANUMERICS},
    "²": "2",
}


def names() -> list[str]:
    return sorted(_SQL_FILES)


def render_statement(name: str) -> str:
    """Render the named statement as a single query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        statement, _, alias = reference.partition(">")
        sql = _SQL_FILES[statement].read_text(encoding="utf-8")
        for dependency in " ".join(
            re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE)
        ).split():
            add_cte(dependency)
        ctes[alias or statement] = re.sub(
            rf"\b({'|'.join(_SQL_MACROS)})\(([^()]*)\)", _expand_macro, sql
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _expand_macro(call: re.Match) -> str:
    unicode_chars = "".join(_ASCII_FOLDING_MAP)
    ascii_chars = "".join(_ASCII_FOLDING_MAP.values())
    return _SQL_MACROS[call[1]].format(
        call[2], space=_WHITESPACE_PATTERN, wide=unicode_chars, narrow=ascii_chars
    )
