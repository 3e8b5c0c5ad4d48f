"""DuckDB SQL reference implementations of each query over the raw tables.

The SQL files favour readability over performance. Each file declares its dependencies in a
``-- uses:`` line and applies cleaning rules through ``{rule:column}`` placeholders.
"""

import re
from functools import cache
from importlib import resources

from forecourt.functions.text import ACCENTED_LETTERS, PLAIN_LETTERS

_TRANSLATE_ARGS = (
    f"'{ACCENTED_LETTERS}{ACCENTED_LETTERS.lower()}', '{PLAIN_LETTERS * 2}'"
)
_FOLD = f"upper(trim(translate(coalesce($, ''), {_TRANSLATE_ARGS}), ' '))"
_TRIM = "trim($, ' ')"

CLEANING_RULES = {
    "trim": _TRIM,
    "fold": _FOLD,
    "key": f"trim(regexp_replace({_FOLD}, '[^A-Z0-9]+', ' ', 'g'), ' ')",
    "tax_id": "regexp_replace(coalesce($, ''), '[^0-9]', '', 'g')",
    "code": "if(ends_with($, '.0'), left($, -2), $)",
    "integer": f"if(regexp_full_match({_TRIM}, '[+-]?[0-9]+'), try_cast({_TRIM} AS INTEGER), NULL)",
    "month": f"""if(regexp_full_match({_TRIM}, '[0-9]{{4}}/[0-9]{{2}}') AND $ NOT LIKE '%0000%',
        try_strptime({_TRIM}, '%Y/%m')::DATE, NULL)""",
    "day": f"""CASE WHEN $ LIKE '%0000%' THEN NULL
        WHEN regexp_full_match({_TRIM}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({_TRIM}, '%d/%m/%Y')
        WHEN regexp_full_match({_TRIM}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({_TRIM}, '%Y-%m-%d')
        END::DATE""",
    "amount": rf"""try_cast(CASE
        WHEN regexp_full_match({_TRIM}, '-?([0-9]{{1,3}}(\.[0-9]{{3}})+(,[0-9]+)?|[0-9]+,[0-9]+)')
            THEN replace(replace({_TRIM}, '.', ''), ',', '.')
        WHEN regexp_full_match({_TRIM}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN {_TRIM}
        END AS DECIMAL(20, 3))""",
    # Scale to thousandths as a 128-bit integer. Half-up rounding of a / b is then (2 * a // b + 1) // 2.
    "units": "(($) * 1000)::HUGEINT",
}


@cache
def _files() -> dict[str, str]:
    sql_files = (
        entry
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }


def names() -> list[str]:
    """Return the sorted names of the available SQL queries."""
    return sorted(_files())


def get_dependencies(name: str) -> list[str]:
    """Return the direct and transitive dependencies of ``name`` in topological order."""
    uses_match = re.search(r"^-- uses: (.*)$", _files()[name], re.MULTILINE)
    direct_deps = uses_match.group(1).split() if uses_match else []
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*get_dependencies(direct_dep), direct_dep)
        )
    )


def read_query_body(name: str) -> str:
    """Return the file's SELECT with placeholders expanded. Running it requires its dependencies to exist as tables."""
    placeholder_pattern = re.compile(rf"\{{({'|'.join(CLEANING_RULES)}):([^{{}}]+)\}}")
    return placeholder_pattern.sub(
        lambda match: CLEANING_RULES[match[1]].replace("$", match[2]), _files()[name]
    )


def build_statement(name: str) -> str:
    """Build a self-contained statement over the raw tables, with dependencies as materialized CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{read_query_body(cte_name)})"
        for cte_name in (*get_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
