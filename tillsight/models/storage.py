"""Persistence for fitted models and their preprocessing, using JSON metadata, Parquet tables and MLlib files."""

from __future__ import annotations

import dataclasses
import importlib
import json
from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tillsight.features.projection import Projection
from tillsight.runtime import run_concurrently
from tillsight.sources.files import list_names, read_text, write_text

_METADATA_FILE = "model.json"
_SUCCESS_MARKER = "_SUCCESS"
_TRUSTED_MODULES = ("tillsight.", "pyspark.ml.")


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Save a new model version under `path`. Readers see the previous version until this one is complete."""
    versions = [int(name) for name in list_names(spark, path) if name.isdigit()]
    version_dir = f"{path}/{max(versions, default=0) + 1:06d}"
    pending_writes: list[Callable[[], None]] = []

    def serialize(value: Any) -> Any:
        if isinstance(value, Projection):
            return {
                "layers": value.getOrDefault(value.layers),
                "undo": value.getOrDefault(value.undo_layers),
            }
        if isinstance(value, np.ndarray):
            return {"array": value.tolist()}
        if isinstance(value, list | tuple):
            return [serialize(item) for item in value]
        class_name = f"{type(value).__module__}.{type(value).__name__}"
        part = f"part-{len(pending_writes)}"
        if isinstance(value, DataFrame):
            pending_writes.append(lambda: value.write.parquet(f"{version_dir}/{part}"))
            return {"table": part}
        if isinstance(value, MLWritable):
            pending_writes.append(lambda: value.save(f"{version_dir}/{part}"))
            return {"class": class_name, "files": part}
        if dataclasses.is_dataclass(value):
            fields = {
                field.name: serialize(getattr(value, field.name))
                for field in dataclasses.fields(value)
            }
            return {"class": class_name, "fields": fields}
        return value

    metadata_json = json.dumps(serialize(model), indent=1)
    run_concurrently(spark, *pending_writes)
    write_text(spark, f"{version_dir}/{_METADATA_FILE}", metadata_json)
    write_text(spark, f"{version_dir}/{_SUCCESS_MARKER}")


def model_exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains a complete model version."""
    return _find_latest_version(spark, path) is not None


def load_model(spark: SparkSession, path: str) -> Any:
    """Load the latest complete model version under `path`."""
    version_dir = _find_latest_version(spark, path)
    if version_dir is None:
        raise FileNotFoundError(f"No complete model is stored at {path}.")

    def deserialize(value: Any) -> Any:
        match value:
            case {"layers": layers, "undo": undo}:
                return Projection(*layers, undo=undo)
            case {"array": values}:
                return np.array(values)
            case {"table": part}:
                return spark.read.parquet(f"{version_dir}/{part}")
            case {"class": class_name, "files": part}:
                return _resolve_trusted_class(class_name).load(f"{version_dir}/{part}")
            case {"class": class_name, "fields": fields}:
                return _resolve_trusted_class(class_name)(
                    **{name: deserialize(field) for name, field in fields.items()}
                )
            case list():
                return [deserialize(item) for item in value]
        return value

    return deserialize(json.loads(read_text(spark, f"{version_dir}/{_METADATA_FILE}")))


def _find_latest_version(spark: SparkSession, path: str) -> str | None:
    version_dirs = (
        f"{path}/{name}" for name in reversed(list_names(spark, path)) if name.isdigit()
    )
    return next(
        (
            version_dir
            for version_dir in version_dirs
            if _SUCCESS_MARKER in list_names(spark, version_dir)
        ),
        None,
    )


def _resolve_trusted_class(qualified_name: str) -> type:
    module, _, name = qualified_name.rpartition(".")
    resolved = (
        getattr(importlib.import_module(module), name)
        if module.startswith(_TRUSTED_MODULES)
        else None
    )
    if not isinstance(resolved, type) or not resolved.__module__.startswith(
        _TRUSTED_MODULES
    ):
        raise ValueError(f"A stored model may not refer to {qualified_name}.")
    return resolved
