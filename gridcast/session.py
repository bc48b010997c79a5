"""Spark session settings and the shared folder for durable intermediate data."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # one BLAS thread per Python worker: Spark already runs a task per core
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
}


def build_session(master: str | None = None, app_name: str = "gridcast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Durable intermediate tables (checkpoints, job outputs written by the
    query wrappers, stream state) live below it, so that they survive the
    loss of an executor.  A cluster must set the folder; only a local session
    that has none gets a scratch folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="gridcast-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint root and read it back.

    Later steps read the files instead of repeating the work, and Spark knows
    the table's true size when it plans joins with it.  Give the table to
    :func:`remove_stored` once no result reads it any more.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _STORED[table] = path
    return table


def remove_stored(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`stored` returned in this run."""
    for table in tables:
        delete_own_path(table.sparkSession, _STORED.pop(table))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def url_path(spark: SparkSession, path: str) -> str:
    """``path`` as it stands in file URLs: absolute, encoded, without scheme and host."""
    fs, jpath = _fs(spark, path)
    return fs.makeQualified(jpath).toUri().getRawPath()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def make_dir(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Atomically move a folder this run wrote into its final place."""
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    if not fs.rename(jsrc, jdst):
        raise RuntimeError(f"could not move {src} to {dst}")


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run created itself (staging output)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(jpath))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Commit a small text record under folder ``path``.

    Every commit is a new file named by a zero-padded sequence number and is
    written aside, then renamed into place (rename is atomic and never
    overwrites); :func:`read_marker` returns the newest record.
    """
    fs, jdir = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    existing = [s.getPath().getName() for s in fs.listStatus(jdir)] if fs.exists(jdir) else []
    seq = max([int(n) for n in existing if n.isdigit()], default=-1) + 1
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}/.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{path}/{seq:020d}")):
        fs.delete(tmp, False)
        raise RuntimeError(f"another writer committed {path}/{seq:020d} first")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The newest record committed by :func:`write_marker`, or None."""
    fs, jdir = _fs(spark, path)
    if not fs.exists(jdir):
        return None
    names = sorted(n for n in (s.getPath().getName() for s in fs.listStatus(jdir)) if n.isdigit())
    if not names:
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{path}/{names[-1]}"))
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would).

    Grouped pandas functions are pickled by reference to their module, so the
    executors need the package.  It is zipped once per application into the
    checkpoint folder and added with ``addPyFile``.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{fresh_dir(spark, 'pyfiles')}/gridcast.zip"
    fs, jpath = _fs(spark, target)
    out = fs.create(jpath, True)
    out.write(bytearray(buffer.getvalue()))
    out.close()
    sc.addPyFile(target)
    _SHIPPED.add(key)
