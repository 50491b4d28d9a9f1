"""Parse and validate landed game documents (``game_files`` rows or live snapshots).

A document is parsed once with the declared schema (``from_json``). Rows that parse
cleanly as an object with an integer id are classified on that fast path. The few rows
that do not (truncated text, arrays, type mismatches, error responses) are re-checked
exactly with the Variant parser, which runs only for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinklab.sources.schemas import CORRUPT_FIELD, GAME_DOCUMENT

STATUSES = ("unparsable", "not_object", "error", "no_id", "no_plays", "ok")

_INTEGER_VARIANTS = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT')"


def parse_document(body: Column) -> Column:
    """The document struct of a JSON text column, with the declared schema."""
    return F.from_json(body, GAME_DOCUMENT, {"columnNameOfCorruptRecord": CORRUPT_FIELD, "mode": "PERMISSIVE"})


def _variant_status(v: str) -> tuple[Column, Column]:
    """Exact status and id from the Variant column ``v`` (null when the text is not JSON)."""
    id_kind = f"coalesce(schema_of_variant(variant_get({v}, '$.id')), 'ABSENT')"
    plays_kind = f"coalesce(schema_of_variant(variant_get({v}, '$.plays')), 'ABSENT')"
    is_obj = f"startswith(schema_of_variant({v}), 'OBJECT')"
    status = F.expr(
        f"""CASE
          WHEN {v} IS NULL THEN 'unparsable'
          WHEN NOT {is_obj} THEN 'not_object'
          WHEN variant_get({v}, '$.error') IS NOT NULL THEN 'error'
          WHEN {id_kind} NOT IN {_INTEGER_VARIANTS} OR try_variant_get({v}, '$.id', 'bigint') = 0 THEN 'no_id'
          WHEN NOT startswith({plays_kind}, 'ARRAY') OR variant_get({v}, '$.plays[0]') IS NULL THEN 'no_plays'
          ELSE 'ok' END"""
    )
    game_id = F.expr(
        f"CASE WHEN {v} IS NOT NULL AND {is_obj} AND {id_kind} IN {_INTEGER_VARIANTS} "
        f"THEN try_variant_get({v}, '$.id', 'bigint') END"
    )
    return status, game_id


# The text's value if it is a single one. The parsers ignore what follows a complete value, so the
# text is read as the first of two elements: anything after its value would move or hide the second.
_PAIR = "try_parse_json(concat('[', {text}, ',0]'))"
_ONE_VALUE = (
    f"CASE WHEN try_variant_get({_PAIR}, '$[1]', 'int') = 0 AND variant_get({_PAIR}, '$[2]', 'variant') IS NULL "
    f"THEN variant_get({_PAIR}, '$[0]', 'variant') END"
)


def with_document(df: DataFrame, body: str = "body", doc: str = "doc") -> DataFrame:
    """Add the parsed document ``doc``, its validation ``status`` and ``game_id``.

    status is the first that applies: unparsable, not_object, error, no_id, no_plays, ok.
    game_id is the integer id when the body is an object that has one, else null.
    Filter on ``status`` only after a shuffle or window, so the parse is not repeated.
    """
    parsed = df.withColumn(doc, parse_document(F.col(body)))
    d = F.col(doc)
    fast = (
        d[CORRUPT_FIELD].isNull()
        & d["id"].isNotNull()
        & (F.instr(F.col(body), '"error"') == 0)
        & F.coalesce(F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit(",0]"))) == 2, F.lit(False))
    )
    parsed = parsed.withColumns({"_fast": fast}).withColumn(
        "_v", F.when(~F.col("_fast"), F.expr(_ONE_VALUE.format(text=f"`{body}`")))
    )
    slow_status, slow_id = _variant_status("_v")
    fast_status = (
        F.when(d["id"] == 0, F.lit("no_id"))
        .when(F.coalesce(F.size(d["plays"]), F.lit(-1)) <= 0, F.lit("no_plays"))
        .otherwise(F.lit("ok"))
    )
    return parsed.withColumns(
        {
            "status": F.when(F.col("_fast"), fast_status).otherwise(slow_status),
            "game_id": F.when(F.col("_fast"), d["id"]).otherwise(slow_id),
        }
    ).drop("_fast", "_v")


def naming_games(files: DataFrame, beginnings: Sequence[str]) -> DataFrame:
    """Files whose text has the first digits of a wanted game id: a valid document spells out its id.

    This is a cheap test before parsing; what it lets through may still belong to another game.
    """
    if not beginnings:
        return files.filter(F.lit(False))
    return files.filter(F.exists(F.array(*[F.lit(str(b)) for b in beginnings]), lambda b: F.contains(F.col("body"), b)))


def season_of(game_id: Column) -> Column:
    """Season start year from a ``SSSSTTNNNN`` game id."""
    return F.floor(game_id / F.lit(1000000)).cast("int")


def game_type_of(game_id: Column) -> Column:
    """Game type (1 preseason, 2 regular, 3 playoff, 4 all-star) from a game id."""
    return F.pmod(F.floor(game_id / F.lit(10000)), F.lit(100)).cast("int")


def validate_games(game_files: DataFrame) -> DataFrame:
    """One ``(path, status, game_id)`` row per landed file; every document is checked."""
    return with_document(game_files.select("path", "body")).select("path", "status", "game_id")


def file_ledger(game_files: DataFrame, event_types: Sequence[str]) -> DataFrame:
    """``(path, landed_at, status, game_id, has_events)`` per landed file: whether its document has plays of these types."""
    checked = with_document(game_files.select("path", "landed_at", "body"))
    wanted = F.exists("doc.plays", lambda play: play["typeDescKey"].isin(*event_types))
    return checked.select("path", "landed_at", "status", "game_id", F.coalesce(wanted, F.lit(False)).alias("has_events"))


def name_matches_game_json(path: Column) -> Column:
    """True when the last path segment matches ``game*.json`` (case-sensitive)."""
    return F.regexp_extract(path, r"([^/]*)$", 1).rlike(r"^game.*\.json$")


def choose_documents(checked: DataFrame, order: tuple[str, ...] = ("landed_at", "path")) -> DataFrame:
    """Keep one valid document per game id: the earliest landed, ties to the smallest path.

    The window is partitioned by game_id, so the one shuffle it needs also serves every
    later per-game window (plays, segments, team totals). Rows without an id get distinct
    negative stand-in keys, so broken files spread over many tasks instead of one, and the
    status test runs after the window, on the parsed columns, never re-parsing the text.
    """
    ok = F.col("status") == "ok"
    stand_in = -(F.pmod(F.xxhash64(F.col("path")), F.lit(1 << 30)) + 1)
    w = Window.partitionBy("game_id").orderBy(ok.desc(), *order)
    return (
        checked.withColumn("game_id", F.coalesce(F.col("game_id"), stand_in))
        .withColumn("_doc_rank", F.row_number().over(w))
        .filter((F.col("_doc_rank") == 1) & ok)
        .drop("_doc_rank")
    )


def accepted_documents(game_files: DataFrame, require_game_name: bool = True) -> DataFrame:
    """Valid documents, one per game id, with ``game_id``, ``doc``, ``path``, ``landed_at``.

    With ``require_game_name`` only files whose name matches ``game*.json`` take part.
    """
    files = game_files.select("path", "landed_at", "body")
    if require_game_name:
        files = files.filter(name_matches_game_json(F.col("path")))
    checked = with_document(files)
    return choose_documents(checked).select("game_id", "path", "landed_at", "doc")


def read_games(game_files: DataFrame) -> DataFrame:
    """One header row per game from the chosen ``game*.json`` document of each game id."""
    docs = accepted_documents(game_files)
    d = F.col("doc")
    return docs.select(
        F.col("game_id"),
        season_of(F.col("game_id")).alias("season"),
        game_type_of(F.col("game_id")).alias("game_type"),
        d["startTimeUTC"].alias("start_time_utc"),
        d["homeTeam"]["id"].alias("home_id"),
        d["homeTeam"]["abbrev"].alias("home_abbrev"),
        d["homeTeam"]["score"].alias("home_score"),
        d["homeTeam"]["sog"].alias("home_sog"),
        d["awayTeam"]["id"].alias("away_id"),
        d["awayTeam"]["abbrev"].alias("away_abbrev"),
        d["awayTeam"]["score"].alias("away_score"),
        d["awayTeam"]["sog"].alias("away_sog"),
        F.size(d["plays"]).cast("int").alias("n_plays"),
        F.col("path").alias("source_path"),
    )
