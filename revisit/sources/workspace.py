"""The shared folder, named by ``spark.checkpoint.dir``, in which jobs cut lineage and keep results."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from revisit.sources.files import Files, join, unique_name
from revisit.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

logger = logging.getLogger(__name__)


def resolve_shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors, and use it as the checkpoint directory if none is set.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="revisit-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Return a new shared folder that exists for the lifetime of the application."""
    return Files(spark).scratch_folder(resolve_shared_folder(spark))


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared folder."""
    folder = (
        str(output_dir)
        if output_dir
        else join(resolve_shared_folder(spark), unique_name(job_name))
    )
    logger.info("%s writes to %s", job_name, folder)
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and persist it to a shared scratch table.

    The result survives executor loss, supports column pruning, and gives Spark size
    statistics for choosing a join strategy.
    """
    return write_table(frame, join(scratch_folder(frame.sparkSession), "rows"))


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on exit so long-running streams do not accumulate scratch files."""
    with Files(frame.sparkSession).draft(
        resolve_shared_folder(frame.sparkSession)
    ) as path:
        yield write_table(frame, path)
