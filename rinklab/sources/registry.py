"""The model registry: versioned logistic goal-probability models with their feature lists."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LogisticModel:
    """One registry row: P(goal) = 1 / (1 + exp(-(intercept + sum(weight_i * feature_i))))."""

    model_ref: str
    model_name: str
    version: int
    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float
    registered_at: object = None
    stage: str | None = None


def _as_model(row) -> LogisticModel:
    d = row.asDict()
    return LogisticModel(
        model_ref=d["model_ref"],
        model_name=d["model_name"],
        version=int(d["version"]),
        features=tuple(d["features"]),
        weights=tuple(float(w) for w in d["weights"]),
        intercept=float(d["intercept"]),
        registered_at=d.get("registered_at"),
        stage=d.get("stage"),
    )


def model_versions(registry: DataFrame, model_name: str) -> list[LogisticModel]:
    """All versions of one model name, oldest version first (a handful of rows)."""
    rows = registry.filter(F.col("model_name") == model_name).orderBy("version").collect()
    return [_as_model(r) for r in rows]


def find_model(registry: DataFrame, model_name: str, version: int | None = None) -> LogisticModel:
    """The registry row of ``model_name`` at ``version`` (default: its highest version).

    Fails unless exactly one row matches.
    """
    versions = model_versions(registry, model_name)
    if version is None:
        if not versions:
            raise LookupError(f"no registered model named {model_name!r}")
        top = max(v.version for v in versions)
        matches = [v for v in versions if v.version == top]
    else:
        matches = [v for v in versions if v.version == int(version)]
    if len(matches) != 1:
        raise LookupError(f"{len(matches)} registry rows for {model_name!r} version {version!r}")
    return matches[0]


def find_model_ref(registry: DataFrame, model_ref: str) -> LogisticModel:
    """The registry row with exactly this ``model_ref``."""
    rows = registry.filter(F.col("model_ref") == model_ref).collect()
    if len(rows) != 1:
        raise LookupError(f"{len(rows)} registry rows for {model_ref!r}")
    return _as_model(rows[0])


def all_models(registry: DataFrame, stage: str | None = None) -> list[LogisticModel]:
    """Every registry row (optionally of one stage), ordered by model_ref."""
    reg = registry if stage is None else registry.filter(F.col("stage") == stage)
    return [_as_model(r) for r in reg.orderBy("model_ref").collect()]
