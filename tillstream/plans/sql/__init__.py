"""Reference implementations of the plans in plain DuckDB SQL, not optimized for scale.

Each query is in a file named after its plan, next to the plan's code, and tests compare the two results. Queries
can reference the shared CTEs in this directory by name and use the macros below as ``{name: argument}``.
"""

import re
from pathlib import Path

_MODULE_DIR = Path(__file__).parent
_PLAN_FILES = {
    file.stem: file
    for file in _MODULE_DIR.parent.glob("*/*.sql")
    if file.parent != _MODULE_DIR
}

_DIGITS = "trim(replace(split_part(abs(ARG)::VARCHAR, 'e', 1), '.', ''), '0')"
_MANTISSA = (
    f"(left({_DIGITS}, 1) || '.' || coalesce(nullif(substr({_DIGITS}, 2), ''), '0'))"
)

_SQL_MACROS = {
    "exact": "(ARG)::VARCHAR::DECIMAL(36, 15)",
    "cents": "(floor(100 * coalesce(ARG, 0)::VARCHAR::DOUBLE + 0.5) / 100)",
    "ten_seconds": "(ARG - (ARG % 10000 + 10000) % 10000)",
    "hour_folder": "strftime(epoch_ms(ARG), '%Y-%m-%d--%H')",
    "text": "coalesce(ARG, 'null')",
    "double": (
        "(CASE WHEN ARG = 0 OR (abs(ARG) >= 0.001 AND abs(ARG) < 1e7) THEN ARG::VARCHAR "
        f"ELSE if(ARG < 0, '-', '') || {_MANTISSA} || 'E' || round(log10(abs(ARG) / {_MANTISSA}::DOUBLE))::INT END)"
    ),
}

# In dependency order: each CTE may reference the ones before it.
_SHARED_CTES = (
    "decoded_messages",
    "valid_messages",
    "stamped_messages",
    "stamped_records",
    "periodic_records",
    "late_data_lines",
    "late_data_runs",
    "final_counts",
    "user_arrivals",
    "alert_runs",
    "user_sessions",
    "newest_totals",
    "unread_messages",
    "parsed_lines",
)


def names() -> list[str]:
    """Return the sorted names of plans that have a reference query."""
    return sorted(_PLAN_FILES)


def build_query(plan_name: str) -> str:
    """Build a self-contained SELECT over views named after the stored tables."""
    body = _PLAN_FILES[plan_name].read_text(encoding="utf-8")
    ctes = []
    for cte_name in reversed(_SHARED_CTES):
        if any(re.search(rf"\b{cte_name}\b", query) for query in (body, *ctes)):
            definition = (_MODULE_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
            ctes.insert(0, f"{cte_name} AS MATERIALIZED (\n{definition})")
    query = f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})" if ctes else body
    for macro_name, template in _SQL_MACROS.items():
        query = re.sub(
            rf"\{{{macro_name}: ([^{{}}]*)\}}", template.replace("ARG", r"\1"), query
        )
    return query
