"""SQL fragments shared by the expected-result SQL texts (DuckDB dialect)."""


def exact_sum_sql(expr: str, factor: str | None = None) -> str:
    """DuckDB text for a sum of amounts over exact decimals."""
    money = f"CAST({expr} AS DECIMAL(28,10))"
    if factor is not None:
        money = f"{money} * {factor}"
    return f"CAST(CAST(SUM({money}) AS VARCHAR) AS DOUBLE)"
