"""Where jobs put the tables they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor sees the same files and a lost executor loses nothing.
Each run takes a new sub-folder, so concurrent or repeated runs never collide
and nothing written earlier is removed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    The setting is read from the session. Only a local-mode session without
    it gets a folder of its own (a single machine has nothing to share);
    on a cluster an unset value is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            sc = spark.sparkContext
        except Exception:
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a folder shared by the cluster") from None
        root = sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"{CHECKPOINT_CONF} must name a folder shared by the cluster"
                )
            root = tempfile.mkdtemp(prefix="tripflow-")
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job."""
    return f"{shared_root(spark)}/tripflow/{label}-{uuid.uuid4().hex[:12]}"


def new_table_name(label: str) -> str:
    """A unique catalog table name for one run of a job."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
