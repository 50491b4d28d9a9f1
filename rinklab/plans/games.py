"""From landed game files to the play and shot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rinklab.operators.features import complex_features, play_features, simple_features
from rinklab.operators.plays import explode_plays, tidy_shots
from rinklab.sources.documents import accepted_documents


def game_plays(game_files: DataFrame) -> DataFrame:
    """Every play of every accepted ``game*.json`` document, keyed ``(game_id, play_idx)``."""
    return explode_plays(accepted_documents(game_files))


def game_shots(game_files: DataFrame) -> DataFrame:
    """The tidy shot table of the accepted documents."""
    return tidy_shots(game_plays(game_files))


def game_simple_features(game_files: DataFrame) -> DataFrame:
    """Simple features (distance, angle, label, net) of the accepted documents."""
    return simple_features(game_shots(game_files))


def game_features(game_files: DataFrame, with_deciding: bool = False) -> DataFrame:
    """The 31-column shot feature table of the accepted documents."""
    return complex_features(game_plays(game_files), with_deciding=with_deciding)


def game_play_features(game_files: DataFrame) -> DataFrame:
    """Every play with clock, previous-play and delta columns."""
    return play_features(game_plays(game_files))
