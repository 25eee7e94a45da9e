"""Where jobs keep their outputs and lineage cuts.

Jobs write into the shared folder that the cluster names in
``spark.checkpoint.dir`` (or that was set with ``setCheckpointDir``), never
into a machine-local temporary folder, so that lost executors do not lose
written results.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Taken from the context or from ``spark.checkpoint.dir``.  Only a local
    session (``local[...]`` master, where this machine is the whole
    cluster) without one gets a fresh temporary folder; any other session
    without one is an error, since a machine-local folder would not survive
    a lost executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and sc.master.startswith("local"):
            path = tempfile.mkdtemp(prefix="isobar-")
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir() or path
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/isobar/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in any store that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(target)
