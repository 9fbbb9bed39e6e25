"""Model persistence, so a trained model can be reused across corpora."""

import io
import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

import numpy as np
from pyspark.sql import SparkSession

from tallyhouse.files import Path


class Model(ABC):
    """Base class for models saved as one pickle-free NumPy archive. Loading executes no code."""

    # Subclasses must bump this whenever their features change, as that invalidates saved weights.
    VERSION = 1

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to any Spark-accessible file system, overwriting an existing file."""
        params, arrays = self._contents()
        header = json.dumps([self._kind(), params]).encode()
        archive = io.BytesIO()
        np.savez_compressed(archive, np.frombuffer(header, np.uint8), *arrays)
        Path(spark, path).write_bytes(archive.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`. Raises ValueError on a type or version mismatch."""
        content = spark.read.format("binaryFile").load(path).first().content
        with np.load(io.BytesIO(content), allow_pickle=False) as archive:
            header, *arrays = archive.values()
        kind, params = json.loads(header.tobytes())
        if kind != cls._kind():
            raise ValueError(f"{path} holds {kind}, not {cls._kind()}.")
        return cls._restored(params, arrays)

    @classmethod
    def _kind(cls) -> str:
        return f"{cls.__name__} version {cls.VERSION}"

    @abstractmethod
    def _contents(self) -> tuple[dict, Sequence[np.ndarray]]:
        """Return the full model state as JSON-serialisable parameters and numeric arrays."""

    @classmethod
    @abstractmethod
    def _restored(cls, params: dict, arrays: Sequence[np.ndarray]) -> Self:
        """Reconstruct a model from the state returned by `_contents`."""
