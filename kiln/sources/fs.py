"""Small file-system calls through Spark's Hadoop ``FileSystem``.

Using the session's Hadoop configuration means the same code works for local
paths, HDFS and object stores configured on the cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path`` (for example ``file:/x/y``)."""
    fs, jpath = _fs(spark, path)
    return fs.makeQualified(jpath).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))




def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``; raise when the file system refuses."""
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    if fs.exists(jdst):
        raise FileExistsError(dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"cannot rename {src} to {dst}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly inside ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    jvm = spark.sparkContext._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(jpath))
    if not len(paths):
        return []
    # One call for all, as a call for each takes far longer; no name has a slash, so the folder parts them.
    folder = paths[0].getParent().toString().rstrip("/") + "/"
    joined = jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return sorted(joined[1 + len(folder) : -1].split(f",{folder}"))


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> list[tuple[str, int]]:
    """(qualified path, length) of files below ``path``, listed on the driver
    (for small folders)."""
    fs, jpath = _fs(spark, path)
    out = []
    it = fs.listFiles(jpath, recursive)
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), int(st.getLen())))
    return out


def remove_created(spark: SparkSession, path: str) -> None:
    """Delete a staging path that the calling job created itself in this run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def rename_many(spark: SparkSession, pairs: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Rename each (src, dst) to a destination that must not exist yet.

    Parent folders are created once per distinct parent.  Returns the pairs
    done; on the first refusal raises with ``done`` attached to the error, so
    a caller can undo exactly what was moved.
    """
    done: list[tuple[str, str]] = []
    if not pairs:
        return done
    fsys, _ = _fs(spark, pairs[0][1])
    path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for parent in sorted({dst.rsplit("/", 1)[0] for _, dst in pairs}):
        fsys.mkdirs(path_class(parent))
    for src, dst in pairs:
        ok = False
        try:
            ok = bool(fsys.rename(path_class(src), path_class(dst)))
        finally:
            if not ok:
                err = OSError(f"cannot rename {src} to {dst}")
                err.done = done
                raise err
        done.append((src, dst))
    return done
