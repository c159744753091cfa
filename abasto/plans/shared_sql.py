"""SQL fragments shared by the ``*_sql`` modules.

Those modules define each job's expected output, with default arguments, as DuckDB SQL over views named after the
tables. They favor clarity, comparing rows pairwise where the jobs use indexes, and serve as reference implementations
in tests.
"""

NOW = "TIMESTAMP '2026-06-30 12:00:00'"
ACTIVE_PROMOTIONS = "SELECT * FROM promotions WHERE status = 1 AND DATE '2026-06-30' BETWEEN start_date AND end_date"


def calls(*tools: str) -> str:
    """Return SQL that selects the deduplicated calls to the given tools."""
    return f"SELECT DISTINCT * FROM tool_calls WHERE tool IN ({', '.join(map(repr, tools))})"


def entries(table: str, column: str, *parent_columns: str) -> str:
    """Return SQL that explodes an array of structs into one row per element, with its fields and ``parent_columns``."""
    parent_select = ", ".join(parent_columns)
    return f"SELECT {parent_select}, entry.* FROM (SELECT {parent_select}, unnest({column}) AS entry FROM {table})"


def strip_accents(text: str) -> str:
    return f"translate({text}, 'áéíóúüñ', 'aeiouun')"


def to_money(amount: str) -> str:
    return f"CAST(round({amount}, 4) AS DECIMAL(18,4))"


def widen_decimal(amount: str) -> str:
    """Cast ``amount`` to a decimal with enough precision for exact multiplication."""
    return f"CAST({amount} AS DECIMAL(28,4))"
