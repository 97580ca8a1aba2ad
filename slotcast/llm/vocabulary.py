"""Locate tokenizer files and broadcast them to executors."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

Machine = TypeVar("Machine")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(
    spark: SparkSession, path: str, factory: Callable[[str], Machine]
) -> Callable[[], Machine]:
    """Broadcast a tokenizer definition and return a getter for the object that ``factory`` builds from it.

    Each Python worker builds the object once and caches it across tasks. This increases worker memory usage, so
    actions that use it are best run in ``small_batches``.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text("utf-8")}
    )

    def get_or_build() -> Machine:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["definition"])
        return broadcast.value["built"]

    return get_or_build
