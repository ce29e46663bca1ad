"""What the operators share at run time: code on the workers and cut lineage."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ratebook.sources.sinks import checkpoint_root

_shipped: set[str] = set()
_held: dict = {}
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application.

    Workers then import it by name, so what a module keeps in memory (word caches,
    parsed tokenizer files) lasts from one task to the next. Batches of rows that go to
    Python are made smaller, unless the session sets their size: texts are long.
    """
    if spark.conf.get(_BATCH_ROWS) == "10000":  # Spark's default, made for short rows
        spark.conf.set(_BATCH_ROWS, "1000")
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parents[1]
    archive = os.path.join(tempfile.mkdtemp(prefix="ratebook-code-"), "ratebook-code.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for path in sorted(package.rglob("*.py")):
            out.write(path, path.relative_to(package.parent))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder.

    The copy survives lost executors; Spark deletes it when the DataFrame is no
    longer referenced (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def read_local_file(path: str) -> bytes:
    """Content of a small file on the driver, to be broadcast by value."""
    return Path(path).read_bytes()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held(owner: str, key, make):
    """``make()``, kept in this worker for the next tasks of the same operator.

    Workers outlive a job. When another operator's task comes, what the last one kept is
    let go, so that the caches of a pipeline's stages don't add up.
    """
    if _held.get("owner") != owner:
        _held.clear()
        _held["owner"] = owner
    if key not in _held:
        _held[key] = make()
    return _held[key]
