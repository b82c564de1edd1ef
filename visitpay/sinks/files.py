"""File output from executors, through ``pyarrow.fs``.

Local folders, HDFS and object stores are reached the same way.  Every file
is written under a temporary name that is unique per task attempt and then
moved to its final name, so a reader never sees a partial file and a retried
task replaces the earlier attempt's result with identical bytes.
"""

from __future__ import annotations

import os
import typing
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from visitpay.session import job_output, local_path


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and plain path of a folder named by an absolute path or URI.

    Spark does not percent-encode local paths, so everything after ``file:`` is
    taken as it stands.  ``s3a`` and ``s3n`` are Hadoop's names for ``s3``.
    """
    if "://" not in uri and not uri.startswith(("/", "file:")):
        raise ValueError(f"output location must be absolute or a URI: {uri!r}")
    if uri.startswith("/") or uri.startswith("file:"):
        return pafs.LocalFileSystem(), local_path(uri)
    scheme, rest = uri.split("://", 1)
    return pafs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}")


def join(base: str, name: str) -> str:
    return base.rstrip("/") + "/" + name


def attempt_tag() -> str:
    try:
        from pyspark import TaskContext
        ctx = TaskContext.get()
        if ctx is not None:
            return f"{ctx.stageId()}-{ctx.partitionId()}-{ctx.attemptNumber()}-{uuid.uuid4().hex[:8]}"
    except Exception:
        pass
    return uuid.uuid4().hex


class _Stream:
    """File-like view of an Arrow output stream for writers such as ``zipfile``."""

    def __init__(self, native):
        self._native = native
        self._pos = 0

    def write(self, data) -> int:
        self._native.write(data)
        self._pos += len(data)
        return len(data)

    def tell(self) -> int:
        return self._pos

    def seekable(self) -> bool:
        return False

    def seek(self, *args):
        raise OSError("output stream is not seekable")

    def flush(self) -> None:
        self._native.flush()

    def close(self) -> None:
        self._native.close()


def _store(uri: str) -> str | int:
    """What two locations share if a file can be moved from one to the other."""
    _, path = filesystem(uri)
    if "://" in uri and not uri.startswith("file:"):
        return "/".join(uri.split("/", 3)[:3])
    while not os.path.exists(path):
        path = os.path.dirname(path)
    return os.stat(path).st_dev


@contextmanager
def staging_folder(spark: SparkSession, out_dir: str) -> Iterator[str]:
    """A folder of this run alone for files that are not complete yet.

    It lies in the session's shared folder, so that a run stopped half way leaves no partial
    file in ``out_dir``; only where files can't be moved from there, it is in ``out_dir``.
    What killed tasks left in it is removed when the run ends.
    """
    folder = job_output(spark, "staging")
    if _store(folder) != _store(out_dir):
        folder = join(out_dir, f"_staging/{uuid.uuid4().hex}")
    fs, path = filesystem(folder)
    fs.create_dir(path, recursive=True)
    try:
        yield folder
    finally:
        fs.delete_dir(path)


class AtomicFile:
    """Context manager: an output stream whose file appears only on success.

    Until then, the file is in the folder ``staging``, by default one within ``folder``.
    """

    def __init__(self, folder: str, name: str, staging: str | None = None):
        self.fs, self.folder = filesystem(folder)
        self.final = join(self.folder, name)
        staging = join(self.folder, "_staging") if staging is None else filesystem(staging)[1]
        self.fs.create_dir(self.folder, recursive=True)
        self.temp = join(staging, f"{attempt_tag()}.part")
        self.fs.create_dir(staging, recursive=True)
        self.stream = None

    def __enter__(self):
        self.stream = _Stream(self.fs.open_output_stream(self.temp))
        return self.stream

    def __exit__(self, exc_type, exc, tb):
        self.stream.close()
        if exc_type is None:
            self.fs.move(self.temp, self.final)
        else:
            self.fs.delete_file(self.temp)
        return False


# Size of the pieces in which file contents are listed.
PIECE_BYTES = 1 << 18


def file_pieces(files: DataFrame) -> DataFrame:
    """Contents of the files named by ``path`` and ``bytes``, in pieces that begin at ``start``.

    Every piece is read from its own place, so that a file of any size is listed by many
    tasks and none holds it whole.  An empty file has one empty piece.
    """
    layout = T.StructType([*files.schema, T.StructField("start", T.LongType()),
                           T.StructField("content", T.BinaryType())])
    piece = PIECE_BYTES

    def read(batches: typing.Iterator[pa.RecordBatch]) -> typing.Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(layout)
        for batch in batches:
            found, size = [], 0
            for row in batch.to_pylist():
                fs, path = filesystem(row["path"])
                with fs.open_input_file(path) as file:
                    file.seek(row["start"])
                    row["content"] = file.read(min(piece, row["bytes"] - row["start"]))
                found.append(row)
                size += len(row["content"])
                if size >= piece:
                    yield pa.RecordBatch.from_pylist(found, schema=schema)
                    found, size = [], 0
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0).cast("long")),
                        F.lit(piece).cast("long"))
    # With a stated number, Spark doesn't merge partitions that are few bytes but much to read.
    parts = max(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                files.sparkSession.sparkContext.defaultParallelism)
    return (files.withColumn("start", F.explode(starts)).repartition(parts, "path", "start")
            .mapInArrow(read, layout))


def open_input(folder: str, name: str):
    """Open the stored bytes of file ``name`` in ``folder``; the name may hold any character."""
    fs, path = filesystem(folder)
    return fs.open_input_stream(join(path, name), compression=None)
