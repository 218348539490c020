"""Load model settings from small JSON or pickle files."""

import io
import json
import pickle
from typing import Any, NoReturn

from pyspark.sql import SparkSession

from tillstream.sources import files

_MAX_FILE_BYTES = 2**20


class _RestrictedUnpickler(pickle.Unpickler):
    """Unpickler for numbers, strings, lists and dicts. Rejects global lookups to prevent code execution."""

    def find_class(self, module: str, name: str) -> NoReturn:
        raise ValueError(
            f"A settings file may hold plain data only, not {module}.{name}."
        )


def read_settings(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a settings dict, using pickle for ``.pkl`` files and JSON otherwise."""
    if files.size_in_bytes(spark, path) > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a settings file.")
    content = files.read_bytes(spark, path)
    settings = (
        _RestrictedUnpickler(io.BytesIO(content)).load()
        if path.endswith(".pkl")
        else json.loads(content)
    )
    if not isinstance(settings, dict):
        raise ValueError(f"{path} must hold one object of named settings.")
    return settings
