"""Game clock arithmetic on ``MM:SS`` texts."""

PERIOD_SECONDS = 1200

# Two signed decimal integers separated by one colon, spaces allowed around each part.
CLOCK_PATTERN = r"^\s*([+-]?[0-9]+)\s*:\s*([+-]?[0-9]+)\s*$"


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def game_seconds_sql(period: str, time_in_period: str, period_seconds: int = PERIOD_SECONDS) -> str:
    """SQL for ``(period - 1) * period_seconds + 60 * M + S``; null when an input is null or malformed."""
    pat = sql_string(CLOCK_PATTERN)
    minutes = f"try_cast(regexp_extract({time_in_period}, {pat}, 1) AS DECIMAL(20, 0))"
    seconds = f"try_cast(regexp_extract({time_in_period}, {pat}, 2) AS DECIMAL(20, 0))"
    total = f"(CAST({period} AS BIGINT) - 1) * {int(period_seconds)} + {minutes} * 60 + {seconds}"
    return f"CASE WHEN {time_in_period} RLIKE {pat} THEN try_cast({total} AS INT) END"
