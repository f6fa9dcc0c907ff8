"""Session helpers: a UTC session and the shared folder for written tables."""

import uuid

from pyspark.sql import SparkSession

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master=None, app_name="trendline", shuffle_partitions=None, extra=None):
    """A session with the settings the jobs assume: UTC clock, AQE on, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark):
    """The cluster-wide folder named by the session's checkpoint directory.

    Written tables and checkpoints go here, never to a machine-local folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) before running jobs that write tables")
    return path.rstrip("/")


def new_run_folder(spark, job_name):
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/trendline/{job_name}-{uuid.uuid4().hex[:12]}"


def staged(df, name):
    """df written once as Parquet in the cluster's shared folder, and read back.

    Later steps then read finished files: nothing is computed twice, and a lost executor costs only its
    own running tasks. Shuffle files of the step are removed once it is written.
    """
    return _written(df, new_run_folder(df.sparkSession, name))


def _written(df, path):
    spark = df.sparkSession
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


class Stages:
    """Staged results of one job, by name. A new one takes the place of the last of its name, whose files go."""

    def __init__(self, spark):
        self.spark, self._folders = spark, {}

    def put(self, name, df):
        """df staged; it may still read the result that it replaces."""
        path = new_run_folder(self.spark, name)
        rows = _written(df, path)
        self.drop(name)
        self._folders[name] = path
        return rows

    def drop(self, *names):
        """Remove the files of results that no later step reads."""
        for name in names:
            if name in self._folders:
                path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._folders.pop(name))
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
