"""Write Parquet tables from tasks with Arrow, which encodes long arrays several times faster than Spark's writer."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from revisit.session import ship_package
from revisit.sources.files import Files, join


def _locate(files: Files, path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(files.qualified(path), safe=":/@"))


def arrow_reaches(spark: SparkSession, path: str) -> bool:
    """Check whether Arrow's drivers and credentials can access a probe file that Hadoop writes next to ``path``."""
    files = Files(spark)
    with files.draft(files.parent(path)) as probe_path:
        files.write_bytes(probe_path, b"")
        try:
            fs, arrow_path = _locate(files, probe_path)
            return fs.get_file_info(arrow_path).is_file
        except (pa.ArrowException, OSError):
            return False


def write_batches(
    df: DataFrame, path: str, transform: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Apply ``transform`` to each batch, write the result as a new Parquet table and read it back.

    ``transform`` must preserve the schema. Each task attempt writes its own file, and only files from the attempts
    that Spark accepts are committed. The table is published atomically. An existing path raises an error and is
    never overwritten.
    """
    spark = df.sparkSession
    files = Files(df.sparkSession)
    ship_package(spark)
    with files.draft(files.parent(path)) as attempts_dir, files.draft(
        files.parent(path)
    ) as staging_dir:
        fs, arrow_attempts_dir = _locate(files, attempts_dir)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            task_context = TaskContext.get()
            transformed_batches = map(transform, batches)
            file_name = f"part-{task_context.partitionId():05d}-{task_context.taskAttemptId()}.snappy.parquet"
            for first_batch in transformed_batches:
                with pq.ParquetWriter(
                    join(arrow_attempts_dir, file_name), first_batch.schema, fs
                ) as writer:
                    for batch in chain([first_batch], transformed_batches):
                        writer.write_batch(batch)
                yield pa.record_batch({"name": [file_name]})

        fs.create_dir(arrow_attempts_dir)
        for (file_name,) in df.mapInArrow(write_partition, "name string").collect():
            files.move(join(attempts_dir, file_name), join(staging_dir, file_name))
        files.write_bytes(join(staging_dir, "_SUCCESS"), b"")
        if not files.matching(staging_dir, "part-*"):
            # Empty input produces no part files, so write an empty one to preserve the schema.
            df.limit(0).write.parquet(staging_dir, mode="append")
        files.move(staging_dir, path)
    return spark.read.schema(df.schema).parquet(path)
