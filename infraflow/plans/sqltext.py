"""Building blocks for the plain-SQL statements of the jobs (DuckDB dialect).

``_p`` is a request's payload when it is a JSON object; the helpers spell out
the payload's ``a or b`` fallback rules (absent, null, '', 0, false and empty
values fall through).
"""

from __future__ import annotations


def get(key: str, src: str = "_p") -> str:
    return f"json_extract_string({src}, '$.{key}')"


def truthy(key: str, src: str = "_p") -> str:
    t = f"json_type({src}, '$.{key}')"
    v = get(key, src)
    return (f"(CASE WHEN {t} = 'VARCHAR' THEN {v} <> '' WHEN {t} = 'BOOLEAN' THEN {v} = 'true' "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({v} AS DOUBLE) <> 0 "
            f"WHEN {t} = 'ARRAY' THEN json_array_length({src}, '$.{key}') > 0 "
            f"WHEN {t} = 'OBJECT' THEN len(json_keys({src}, '$.{key}')) > 0 ELSE false END)")


def text_or(keys: list[str], default: str) -> str:
    parts = [f"CASE WHEN {truthy(k)} THEN {get(k)} END" for k in keys]
    return f"coalesce({', '.join(parts)}, '{default}')"


def int_or(keys: list[str], default: int) -> str:
    parts = []
    for k in keys:
        d = f"TRY_CAST(trim({get(k)}) AS DECIMAL(38, 9))"
        parts.append(f"CASE WHEN {truthy(k)} AND {d} = floor({d}) THEN CAST({d} AS BIGINT) END")
    return f"coalesce({', '.join(parts)}, {default})"


PAYLOAD = ("CASE WHEN json_valid(request_data) AND json_type(request_data) = 'OBJECT' "
            "THEN request_data END AS _p")


def string_list(key: str, src: str = "_p", default: str = "[]") -> str:
    """A JSON list of scalars as a list of text, or ``default`` when absent or not a list."""
    return (f"CASE WHEN json_type({src}, '$.{key}') = 'ARRAY' "
            f"THEN CAST(json_extract_string({src}, '$.{key}[*]') AS VARCHAR[]) ELSE {default} END")
