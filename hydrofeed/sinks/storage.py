"""Where jobs keep checkpoints and scratch output, and file access for executors.

The shared folder is the one the cluster names in ``spark.checkpoint.dir``.
Only when a session leaves it unset (a local session, as in tests) does the
library make a folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_OWN_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    app = spark.sparkContext.applicationId
    if app not in _OWN_ROOTS:
        _OWN_ROOTS[app] = tempfile.mkdtemp(prefix="hydrofeed-")
    return _OWN_ROOTS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_root(spark)}/checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/hydrofeed/{name}-{uuid.uuid4().hex[:12]}"


def filesystem(path: str):
    """A ``pyarrow`` file system and the path inside it, for plain paths and for URIs as Spark writes them."""
    from pyarrow import fs

    scheme, _, rest = path.partition(":")
    if "/" in scheme or not rest:
        return fs.LocalFileSystem(), os.path.abspath(path)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    # Hadoop's names for S3 stores
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme in ("s3a", "s3n") else path)


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def dealt_evenly(spark: SparkSession, files: list[tuple], schema: str) -> DataFrame:
    """A small list of work on files as a DataFrame whose tasks get about equal shares of it.

    Several tasks for each core, so that a core that is done early takes another one. Dealing a short list out by
    ``repartition`` gives some tasks many entries and others none.
    """
    shares = max(1, min(len(files), 8 * spark.sparkContext.defaultParallelism))
    return spark.createDataFrame(spark.sparkContext.parallelize(files, shares), schema)


_SHIPPED: set[str] = set()


def ensure_on_executors(spark: SparkSession) -> None:
    """Make the ``hydrofeed`` package importable by executor Python workers.

    Steps that run Python on executors (the archive writer and readers) need
    it. The package is zipped once per application into the shared folder and
    added with ``addPyFile``, which ships it to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import zipfile
    from pathlib import Path

    package = Path(__file__).resolve().parents[1]
    archive_uri = join_path(scratch_path(spark, "package"), "hydrofeed.zip")
    fs, archive = filesystem(archive_uri)
    fs.create_dir(archive.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(archive) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(package.rglob("*")):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, path.relative_to(package.parent).as_posix())
    spark.sparkContext.addPyFile(archive_uri)
    _SHIPPED.add(app)


class staging_folder:
    """A new folder under the shared root for one run, removed when the block succeeds.

    Only the folder this object created is ever removed, and only after the
    block completed (its deliveries were committed); after a failure it is
    kept, so nothing staged is lost.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.path = scratch_path(spark, name)

    def __enter__(self) -> str:
        fs, local = filesystem(self.path)
        fs.create_dir(local, recursive=True)
        return self.path

    def __exit__(self, exc_type, exc, tb) -> None:
        if exc_type is not None:
            return
        fs, local = filesystem(self.path)
        if fs.get_file_info(local).type.name == "Directory":
            fs.delete_dir(local)
