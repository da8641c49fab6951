"""Save and load a fitted classifier of bounded size as a single JSON file in a shared folder."""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from ridgemill.sources.storage import Folder
from ridgemill.sources.workspace import Workspace

_MODEL_FILENAME = "model.json"


def save_fields(
    spark: SparkSession, folder: str, name: str, fields: Mapping[str, list]
) -> None:
    """Save a model under ``name``. An existing model is replaced only once the write completes."""

    def write_model(staging_path: str) -> None:
        (Folder(spark, staging_path) / _MODEL_FILENAME).write_text(json.dumps(fields))

    Workspace(spark, folder).table(name).replace_with(write_model)


def load_fields(spark: SparkSession, folder: str, name: str) -> dict[str, list]:
    file = Folder(spark, folder) / name / _MODEL_FILENAME
    if not file.exists():
        raise FileNotFoundError(f"there is no {name} in {folder}")
    return json.loads(file.read_text())
