"""Session helpers: local sessions for development and shared work folders.

Jobs that persist tables, archives or checkpoints write below the folder the
cluster names in ``spark.checkpoint.dir`` so that their output survives the
loss of any executor. A machine-local folder is only used when that setting is
absent and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "tidemark") -> SparkSession:
    """A local session with the settings the library is developed against."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints written by jobs.

    Taken from ``spark.checkpoint.dir``. When it is unset and the session is
    local, a fresh temporary folder is set as the checkpoint directory; on a
    cluster an unset directory is an error, since executor-local folders do not
    survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tidemark jobs")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


#: Work folders that this process handed out.
_work_dirs: list[str] = []


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared root for one run of one job."""
    path = f"{scratch_root(spark)}/tidemark-work/{name}-{uuid.uuid4().hex[:12]}"
    _work_dirs.append(path)
    return path


def remove_work_dirs(spark: SparkSession) -> None:
    """Delete what jobs of this process left in work folders.

    Results of jobs are read from there: call this once they were written elsewhere or aren't needed.
    """
    while _work_dirs:
        remove_own_path(spark, _work_dirs.pop())


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text_marker(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
