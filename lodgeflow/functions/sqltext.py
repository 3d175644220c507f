"""Pieces of reference SQL (DuckDB dialect) shared by the analyses' reference
queries: exact half-away-from-zero rounding of a quotient."""


def r2_sql(num: str, den: str, scale: int = 2) -> str:
    """SQL for ``num / den`` rounded to ``scale`` places from the exact value,
    halves away from zero; NULL when ``den`` is 0 or either side is NULL.
    Both sides may be integers or decimals of at most two places."""
    p = f"(CAST(round(CAST({num} AS DECIMAL(38,2)) * 100, 0) AS HUGEINT) * {10 ** scale})"
    q = f"CAST(round(CAST({den} AS DECIMAL(38,2)) * 100, 0) AS HUGEINT)"
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return (f"(CASE WHEN {q} = 0 THEN NULL ELSE CAST(CAST(sign({p}) * sign({q}) * "
            f"((2 * abs({p}) + abs({q})) // (2 * abs({q}))) AS DECIMAL(38,0)) * {unit} "
            f"AS DECIMAL(38,{scale})) END)")
