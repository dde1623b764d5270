"""Locate tokenizer files and broadcast them to the executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str | os.PathLike) -> Broadcast:
    """Broadcast the file's bytes to the executors. The size depends only on the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())
