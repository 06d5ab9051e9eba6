"""Tokenizer files: read once by the driver, shipped to tasks, built once per Python worker."""

from __future__ import annotations

import os
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to the setting ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shipped(spark: SparkSession, path: str) -> Broadcast[str]:
    """The text of a tokenizer file, a few megabytes, for use in tasks."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=2)
def built(definition: str) -> Tokenizer:
    """The tokenizer that a file's text defines."""
    return Tokenizer.from_str(definition)
