"""Date-partitioned Parquet tables under one root folder.

Layout:

- ``market/vNNNNNN``: the market dimension, hashed into buckets. Every write
  goes to a new version folder that holds only the buckets it changed;
  readers take each bucket from the newest version that committed.
- ``tick_daily_last/tick_date=...``: each market's last tick of each UTC day,
  rewritten with every tick partition it summarizes; scoring runs read it
  instead of the whole tick history.
- ``price_tick/tick_date=YYYY-MM-DD``, ``category_momentum_daily/day_date=...``,
  ``daily_bars/bar_date=...``: time series partitioned by the UTC date of their
  time column, so dated reads prune whole folders and merges rewrite only the
  dates they touch (dynamic partition overwrite).
- ``trend_score/run_date=.../run=...``, ``trend_signal/...``: also split by run
  inside the date, so writing a run leaves the other runs' files alone. ``run``
  is the run instant in microseconds, or 0 for runs stored together in bulk.
- ``trend_category_index``: small derived table, replaced whole.

Merged tables carry hidden ordering columns (``_seq``, ``_first``,
``_last``) that make feed merges independent of arrival order; ``read``
drops them.

Rows are written in ranges of (date, market_uid) so one busy date is spread
over many files rather than one task.

A partition is named by its date, or by date and run as ``date~run``.
"""

from hashlib import md5

from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendline import schemas
from trendline.functions.timeutil import utc_date

PARTITIONED = {
    "price_tick": ("tick_date", "ts"),
    "tick_daily_last": ("tick_date", "ts"),
    "trend_score": ("run_date", "run_at"),
    "trend_signal": ("run_date", "run_at"),
    "category_momentum_daily": ("day_date", "day"),
    "daily_bars": ("bar_date", "day"),
}
BY_RUN = ("trend_score", "trend_signal")
SORT_WITHIN = {
    "price_tick": ("market_uid", "ts"),
    "tick_daily_last": ("market_uid",),
    "trend_score": ("market_uid", "run_at"),
    "trend_signal": ("market_uid", "run_at"),
    "category_momentum_daily": ("category",),
    "daily_bars": ("market_uid",),
}
SEQUENCE = T.StructType([T.StructField("src", T.IntegerType()), T.StructField("fetched_at", T.TimestampType()),
                         T.StructField("id", T.LongType()), T.StructField("position", T.IntegerType())])
HIDDEN = {"market": ("_first", "_last"), "price_tick": ("_seq",)}
MARKET_BUCKETS = 16

# Table roots this process created; only their partition folders may be removed.
_CREATED_HERE = set()


def _jvm_fs(spark, path):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


class TableStore:
    """Tables of one deployment under ``root`` (a shared, cluster-visible folder)."""

    def __init__(self, spark, root, created=False):
        self.spark = spark
        self.root = root.rstrip("/")
        if created:
            _CREATED_HERE.add(self.root)

    @classmethod
    def create(cls, spark, root):
        """A new, empty store at root (which must not exist yet)."""
        fs, p = _jvm_fs(spark, root)
        if fs.exists(p):
            raise FileExistsError(f"store folder already exists: {root}")
        fs.mkdirs(p)
        return cls(spark, root, created=True)

    # ---------- paths ----------
    def path(self, name):
        return f"{self.root}/{name}"

    def exists(self, name):
        fs, p = _jvm_fs(self.spark, self.path(name))
        return fs.exists(p)

    def _children(self, path):
        fs, p = _jvm_fs(self.spark, path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    # ---------- schemas ----------
    def _stored_schema(self, name):
        """Public, hidden and partition columns of a stored table; reads never look at the files for them."""
        base = schemas.PRICE_TICK if name == "tick_daily_last" else schemas.TABLES[name]
        fields = list(base.fields) + [T.StructField(c, SEQUENCE) for c in HIDDEN.get(name, ())]
        if name in PARTITIONED:
            fields.append(T.StructField(PARTITIONED[name][0], T.DateType()))
        if name in BY_RUN:
            fields.append(T.StructField("run", T.LongType()))
        return T.StructType(fields)

    # ---------- reads ----------
    def read_raw(self, name):
        """Stored rows including partition and hidden columns."""
        schema = self._stored_schema(name)
        paths = self._market_paths() if name == "market" else [self.path(name)] if self.exists(name) else []
        if not paths:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(*paths)
        removed = self.removed(name)
        return df.where(~self.partition_key(name).isin(sorted(removed))) if removed else df

    def read(self, name):
        """The table with exactly its public columns."""
        schema = schemas.PRICE_TICK if name == "tick_daily_last" else schemas.TABLES[name]
        return self.read_raw(name).select(*schemas.columns(schema))

    def read_partitions(self, name, keys):
        """Stored rows of the named partitions; other folders are not read."""
        dates = sorted({k.split("~")[0] for k in keys})
        rows = self.read_raw(name).where(F.col(PARTITIONED[name][0]).isin(dates))
        if name not in BY_RUN:
            return rows
        runs = sorted({int(k.split("~")[1]) for k in keys})
        return rows.where(F.col("run").isin(runs) & self.partition_key(name).isin(sorted(keys)))

    def read_latest_date(self, name):
        """Stored rows of the newest date, which the list of partitions tells without reading any row."""
        dates = self.dates(name)
        newest = max(dates, key=lambda d: (not d.startswith("-"), len(d), d), default=None)
        return self.read_raw(name).where(F.col(PARTITIONED[name][0]) == F.lit(newest).cast("date"))

    def partition_key(self, name):
        """The name of a row's partition."""
        date = F.col(PARTITIONED[name][0]).cast("string")
        return F.concat_ws("~", date, F.col("run").cast("string")) if name in BY_RUN else date

    def partitions(self, name, dates=None):
        """Names of the partitions present, of all dates or of the given ones."""
        removed = self.removed(name)
        return [k for k in self._folders(name, dates) if k not in removed]

    def dates(self, name):
        """Partition dates present in a partitioned table."""
        if name in BY_RUN and not self.removed(name):
            return self._dates(name)
        return sorted({k.split("~")[0] for k in self.partitions(name)})

    def _dates(self, name):
        part = PARTITIONED[name][0]
        return [c.split("=", 1)[1] for c in self._children(self.path(name)) if c.startswith(part + "=")]

    def _folders(self, name, dates=None):
        dates = [d for d in self._dates(name) if dates is None or d in dates]
        if name not in BY_RUN:
            return dates
        return [f"{d}~{c.split('=', 1)[1]}" for d in dates
                for c in self._children(f"{self.path(name)}/{PARTITIONED[name][0]}={d}") if c.startswith("run=")]

    def _partition_path(self, name, key):
        date, _, run = key.partition("~")
        return f"{self.path(name)}/{PARTITIONED[name][0]}={date}" + (f"/run={run}" if run else "")

    def run_folder(self, name, dates, bulk=False):
        """A column expression: the ``run`` value under which each row of these dates is to be stored.

        A run that has its own folder stays there. With bulk all others are stored together; without it
        only those already stored so.
        """
        own = sorted({int(k.split("~")[1]) for k in self.partitions(name, dates)})
        instant = F.unix_micros("run_at")
        if bulk:
            return F.when(instant.isin([r for r in own if r]), instant).otherwise(F.lit(0).cast("long"))
        together = []
        if 0 in own:                         # at most one row per run of these dates
            rows = self.read_partitions(name, [f"{d}~0" for d in dates])
            together = [r[0] for r in rows.select(instant).distinct().collect()]
        return F.when(instant.isin(together), F.lit(0).cast("long")).otherwise(instant)

    # ---------- removed partitions ----------
    def removed(self, name):
        """Partitions whose rows are gone although their files may remain.

        Each change adds an empty file to the table's record, named ``number.partition.gone`` or
        ``number.partition.back``; a partition's last entry holds.
        """
        last = {}
        for entry in self._children(f"{self.root}/_removed/{name}"):
            _, key, state = entry.split(".")[:3]
            last[key] = state
        return {k for k, state in last.items() if state == "gone"}

    def _record(self, name, keys, state):
        folder = f"{self.root}/_removed/{name}"
        number = max((int(e.split(".")[0]) for e in self._children(folder)), default=0)
        for i, key in enumerate(sorted(keys), 1):
            fs, p = _jvm_fs(self.spark, f"{folder}/{number + i:012d}.{key}.{state}")
            fs.create(p, False).close()

    # ---------- compact partitions ----------
    def compact(self, name, keys):
        """Those of the partitions whose files are still the ones that compaction wrote."""
        known = set(self._children(f"{self.root}/_compact/{name}"))
        return {k for k in keys if self._files_mark(name, k) in known}

    def record_compact(self, name, keys):
        """Note that the present files of partitions are compact; any later write gives them new files."""
        for key in keys:
            fs, p = _jvm_fs(self.spark, f"{self.root}/_compact/{name}/{self._files_mark(name, key)}")
            fs.create(p, True).close()

    def _files_mark(self, name, key):
        files = self._children(self._partition_path(name, key))
        return f"{key}.{md5(' '.join(sorted(files)).encode()).hexdigest()}"

    # ---------- market versions ----------
    def _committed_markets(self):
        versions = []
        for v in self._children(self.path("market")):
            fs, p = _jvm_fs(self.spark, f"{self.path('market')}/{v}/_SUCCESS")
            if v.startswith("v") and fs.exists(p):
                versions.append(v)
        return versions

    def market_version(self):
        """The newest version of the market table that committed, None before the first."""
        return max(self._committed_markets(), default=None)

    def _market_paths(self):
        """The newest folder of every bucket; a version named ``full`` replaces all buckets before it."""
        newest = {}
        for version in reversed(self._committed_markets()):
            folder = f"{self.path('market')}/{version}"
            for bucket in self._children(folder):
                if bucket.startswith("bucket="):
                    newest.setdefault(bucket, f"{folder}/{bucket}")
            if version.endswith("full"):
                break
        return sorted(newest.values())

    @staticmethod
    def market_bucket():
        return F.pmod(F.xxhash64("market_uid"), F.lit(MARKET_BUCKETS)).cast("int")

    def write_market(self, df, buckets=None):
        """Write market (with any hidden columns) as a new version; returns its path.

        df holds all rows of the given buckets, or of the whole table; other buckets stay as they are.
        """
        tried = [int(v[1:7]) for v in self._children(self.path("market")) if v.startswith("v")]
        nxt = max(tried, default=0) + 1     # also past versions whose write failed
        path = f"{self.path('market')}/v{nxt:06d}-{'full' if buckets is None else 'part'}"
        (df.withColumn("bucket", self.market_bucket()).repartition("bucket")
         .write.mode("errorifexists").partitionBy("bucket").parquet(path))
        return path

    # ---------- partitioned writes ----------
    def with_partition(self, name, df):
        part, tcol = PARTITIONED[name]
        return df.withColumn(part, utc_date(F.col(tcol)))

    def arranged(self, name, df, num_partitions=None):
        """df in ranges of its partitions and the order within them: a large date is split between markets.

        Without a fixed number of ranges, AQE joins small neighbouring ones.
        """
        folders = [PARTITIONED[name][0], "run"] if name in BY_RUN else [PARTITIONED[name][0]]
        return df.repartitionByRange(*([num_partitions] if num_partitions else []), *folders, *SORT_WITHIN[name])

    def overwrite_partitions(self, name, df, num_partitions=None, whole_table=False, keys=None):
        """Replace exactly the partitions present in df (others untouched). Runs go in bulk unless df has ``run``.

        With ``whole_table`` every earlier partition is replaced (a full rebuild).
        df must not be lazily reading the same partitions; callers pass a
        checkpointed or independent DataFrame. The exception are rows that come ``arranged``, with ``keys``
        naming exactly their partitions: they are read once, and old files go when all new ones are written.
        """
        part = PARTITIONED[name][0]
        if part not in df.columns:
            df = self.with_partition(name, df)
        if name in BY_RUN and "run" not in df.columns:
            df = df.withColumn("run", F.lit(0).cast("long"))
        removed = self.removed(name)
        again = removed if whole_table or not removed else removed & set(keys) if keys is not None else {
            r[0] for r in df.select(self.partition_key(name).alias("key")).where(F.col("key").isin(sorted(removed)))
            .distinct().collect()}
        folders = [part, "run"] if name in BY_RUN else [part]
        order = [*folders, *SORT_WITHIN[name]]
        spread = df if keys is not None else self.arranged(name, df, num_partitions)
        (spread.sortWithinPartitions(*order)
           .write.mode("overwrite").option("partitionOverwriteMode", "static" if whole_table else "dynamic")
           .option("compression", "zstd").partitionBy(*folders).parquet(self.path(name)))
        self._record(name, again, "back")

    def replace_table(self, name, df):
        """Replace a whole small table (the category index)."""
        df.write.mode("overwrite").parquet(self.path(name))

    def drop_partitions(self, name, keys):
        """Remove whole partitions; returns those removed.

        Reads leave them out from then on, until they are written again. Their files are deleted
        only in stores that this process created.
        """
        gone = sorted(set(keys) & set(self.partitions(name)))
        self._record(name, gone, "gone")
        if self.root in _CREATED_HERE:
            for key in gone:
                fs, p = _jvm_fs(self.spark, self._partition_path(name, key))
                fs.delete(p, True)
        return gone
