"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_WORK_ROOTS: dict[int, str] = {}


def build_session(master: str | None = None, app_name: str = "quarry",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, the session clock is UTC so wall-clock dates never shift, and the
    web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               # tables computed once are deleted when nothing refers to them any more
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for durable job state (ledgers, stream checkpoints).

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a private temporary folder, which is also
    registered as its checkpoint directory.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job state")
    key = id(spark.sparkContext)
    if key not in _LOCAL_WORK_ROOTS:
        root = tempfile.mkdtemp(prefix="quarry-work-")
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
        _LOCAL_WORK_ROOTS[key] = root
    return _LOCAL_WORK_ROOTS[key]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`work_root`."""
    return "/".join([work_root(spark), *parts])


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and read back from the shared checkpoint folder, for
    tables that a job uses several times."""
    work_root(df.sparkSession)  # a local session without the setting gets a folder here
    return df.checkpoint()


_SHIPPED: dict[int, set[str]] = {}


def ship_code(spark: SparkSession, *packages) -> None:
    """Make Python packages importable on the executors.

    Pandas UDFs refer to their functions by module, so the Python workers
    must be able to import this package.  A cluster job normally passes a zip
    with ``--py-files``; this does the same from a running session by zipping
    each package (a module object) once and adding it with ``addPyFile``.
    """
    import shutil

    sc = spark.sparkContext
    done = _SHIPPED.setdefault(id(sc), set())
    for pkg in packages:
        name = pkg.__name__
        if name in done:
            continue
        folder = os.path.dirname(os.path.abspath(pkg.__file__))
        parent = os.path.dirname(folder)
        out = tempfile.mkdtemp(prefix="quarry-code-")
        archive = shutil.make_archive(os.path.join(out, name), "zip", root_dir=parent, base_dir=name)
        sc.addPyFile(archive)
        done.add(name)
