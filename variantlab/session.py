"""Session helpers: a local session for development and the shared checkpoint folder.

On a cluster the checkpoint folder must be shared storage that every executor can
reach; it is read from ``spark.checkpoint.dir``. Only a local-mode session without that
setting gets a private temporary folder, so small runs and tests work out of the box.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "variantlab") -> SparkSession:
    """A local-mode session tuned for small inputs (UI off, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When unset on a local-mode session a fresh temporary folder is created and set; on a
    cluster an unset value is an error, because a machine-local folder would not survive
    the loss of that machine.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    # spark.checkpoint.dir is fixed once the context starts, so the local folder is set
    # on the context only; later calls find it through getCheckpointDir().
    folder = tempfile.mkdtemp(prefix="variantlab-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one run's outputs."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def default_stage(spark: SparkSession, name: str, root: str) -> str:
    """A stable stage path under the checkpoint folder, for jobs run without an output path.

    Each input folder ``root`` has its own stages.

    Writes add versions under it (see ``variantlab.sources.files.write_stage``), so
    repeated runs replace the stage for readers without deleting earlier files.
    """
    of_root = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/stages/{of_root}/{name}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs that run Python on executors (Arrow batch scoring, explanation, histogram
    passes) call this first. On a cluster the package is part of the deployment
    (``spark-submit --py-files variantlab.zip`` or installed on the executors), so
    nothing is done. A local-mode session gets a zip of the package, built in a private
    temporary folder and added with ``addPyFile``, so runs from a source checkout work.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED or not spark.sparkContext.master.partition("[")[0] == "local":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="variantlab-pkg-")
    archive = os.path.join(folder, "variantlab.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
