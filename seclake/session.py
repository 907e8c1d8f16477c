"""Where jobs keep their outputs: a folder under the cluster's shared
checkpoint directory.

The cluster names a shared, fault-tolerant folder in `spark.checkpoint.dir`;
every written table, export, checkpoint and stream state of this package
lives below it. A local session without that setting gets a fresh temporary
folder, which is fine on one machine and refused on a cluster.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    When it is unset and the master is local, a new temporary folder becomes
    the session's checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
        # The setting is static; a local session without it gets a temporary
        # folder as its checkpoint directory.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seclake-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """A short folder-safe name for one input folder, stable across runs."""
    base = re.sub(r"[^A-Za-z0-9]+", "_", os.path.basename(data_dir.rstrip("/"))).strip("_") or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:8]
    return f"{base}_{digest}"


def workspace(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output folder of one job over one input folder.

    The same job over the same input always gets the same folder, so a rerun
    overwrites its own output instead of adding to it.
    """
    return "/".join([checkpoint_root(spark), "seclake", dataset_tag(data_dir), *parts])


def database_name(data_dir: str, kind: str = "lake") -> str:
    """Catalog database holding the registered tables of one input folder."""
    return f"seclake_{kind}_{dataset_tag(data_dir)}".lower()


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Session settings for a run over `input_bytes` of landed data on
    `cores` executor cores.

    Shuffle partitions start at about 256 MB of input each (at least two per
    core), and adaptive execution coalesces them down to ~128 MB after each
    map stage and splits skewed ones, so partitions fit executor memory
    whether one job reads a day or a year. File splits stay at 256 MB. The
    broadcast threshold only bounds Catalyst's own size-checked broadcasts
    (the per-file listing); no plan here forces a broadcast of a table that
    grows with the rows.
    """
    per_partition = 256 * 1024 * 1024
    partitions = max(2 * cores, -(-input_bytes // per_partition))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
    }
