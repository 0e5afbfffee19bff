"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "tessera") -> SparkSession:
    """A local session with the settings the jobs are tuned for (UTC, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the session's checkpoint directory (``spark.checkpoint.dir``). Only a
    local session without one gets a fresh temporary folder; on a cluster a
    machine-local folder would be lost with its executor, so a missing setting
    is an error there.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a context handle (remote clients)
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc is not None:
            sc.setCheckpointDir(configured)
            return sc.getCheckpointDir() or configured
        return configured
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tessera-checkpoints-")
        if sc is not None:
            sc.setCheckpointDir(folder)
            return sc.getCheckpointDir() or folder
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/tessera-work/{name}-{uuid.uuid4().hex}"


class WorkTables:
    """Intermediate Parquet tables of one job run, under a fresh folder of the checkpoint area.

    ``keep`` writes a DataFrame once and returns it read back: the lineage is cut,
    a lost executor never replays earlier steps, and the table carries file sizes.
    Leaving the ``with`` block deletes every table but those kept with
    ``result=True``, which hold what the job returns.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.base = work_dir(spark, name)
        self._temporary: set[str] = set()

    def __enter__(self) -> WorkTables:
        return self

    def __exit__(self, *_) -> None:
        self.drop(*self._temporary)

    def keep(self, df: DataFrame, slot: str, result: bool = False) -> DataFrame:
        """Writes ``df`` as table ``slot`` (replacing an earlier one) and reads it back."""
        path = f"{self.base}/{slot}"
        df.write.mode("overwrite").parquet(path)
        if not result:
            self._temporary.add(slot)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *slots: str) -> None:
        """Deletes tables that this run wrote; later reads of them would fail."""
        jvm = self.spark._jvm
        for slot in set(slots) & self._temporary:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.base}/{slot}")
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
            self._temporary.discard(slot)
