"""Structured Streaming forms of the activity reports and of order staging.

Input arrives as files in a landing folder: Parquet line tables (`line_id`,
`file_name`, `line`), or with `text_files` the raw log files themselves, whose
lines have no `line_id`. Progress is kept in a checkpoint folder, so a stopped
job resumes after its last committed batch and never counts a file twice:

* the report streams add the counts of every batch to those that earlier batches saved
  (no watermark, so a line days behind the newest time still updates its bucket). Every batch
  saves only the groups that it changed, in a folder of its own, which replaying
  the batch after a failure rewrites. Readers take the newest row of each group
  from the completely written folders. Every `COMPACT_EVERY` batches these are
  merged into one folder of totals, from which readers start. Nothing is held in Spark's state
  store, so what the streams remember takes disk and no memory, and a batch reads of it only its own range of hours;
* late-line alerts need no state: log files arrive whole, so each batch judges its own. The
  alerts of a batch get a folder of their own, too, and all such folders together are the result;
* order staging appends every batch through Spark's Parquet file sink, whose
  commit log makes each row land exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.times import MS_PER_HOUR
from ..operators.activity import action_count_columns, report_bucket
from ..operators.quality import late_event_alerts
from ..schemas import LINE_SCHEMA
from ..sources.feeds import read_activity, read_purchase_orders
from ..sources.parquet import write_parquet

# Files read per micro-batch unless the caller says otherwise.
FILES_PER_BATCH = 16

# The reports have one row per product and hour or day.
REPORT_KEYS = ("product", "timestamp_hour")

# Batches after which a report's changes are merged.
COMPACT_EVERY = 50

_CHANGES = "changes-"
_TOTALS = "totals-"
_ROWS = "rows-"


def line_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH, text_files: bool = False) -> DataFrame:
    """A streaming line table over the Parquet or raw text files arriving in `source`."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", "true")
    if not text_files:
        return reader.schema(LINE_SCHEMA).parquet(source)
    return reader.option("lineSep", "\n").text(source).select(
        F.lit(None).cast("long").alias("line_id"), F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def _folder(output: str, kind: str, batch_id: int) -> str:
    return f"{output.rstrip('/')}/{kind}{batch_id:012d}"


def _file_system(spark: SparkSession, path: str):
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return root, root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _newest_totals(written: list[tuple[str, int]]) -> int:
    return max((batch for kind, batch in written if kind == _TOTALS), default=-1)


def _written(spark: SparkSession, output: str) -> list[tuple[str, int]]:
    """Kind and batch of every completely written folder under `output`."""
    root, fs = _file_system(spark, output)
    if not fs.exists(root):
        return []
    paths = [st.getPath() for st in fs.listStatus(root) if st.isDirectory()]
    named = [(kind, p) for p in paths for kind in (_CHANGES, _TOTALS, _ROWS) if p.getName().startswith(kind)]
    return [(kind, int(p.getName()[len(kind):])) for kind, p in named if fs.exists(p.suffix("/_SUCCESS"))]


def _newest_rows(spark: SparkSession, output: str, written: list[tuple[str, int]]) -> DataFrame:
    """The newest row of every group in the newest totals and the changes after them."""
    start = _newest_totals(written)
    paths = [_folder(output, kind, batch) for kind, batch in written if batch > start or (kind, batch) == (_TOTALS, start)]
    rows = spark.read.parquet(*paths)
    newest = [F.max_by(c, "batch").alias(c) for c in rows.columns if c not in (*REPORT_KEYS, "batch")]
    return rows.groupBy(*REPORT_KEYS).agg(*newest, F.max("batch").alias("batch"))


def save_changes(output: str, compact_every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """A batch writer that keeps a report current in `output` from the groups that each batch changes.

    Folders that merged totals replaced are deleted at the next merge, when readers have moved on,
    if this run wrote them; those of earlier runs stay, unread.
    """
    own: set[tuple[str, int]] = set()

    def save(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch.withColumn("batch", F.lit(batch_id).cast("long")), _folder(output, _CHANGES, batch_id))
        own.add((_CHANGES, batch_id))
        if (batch_id + 1) % compact_every:
            return
        spark = batch.sparkSession
        # A replayed batch merges what it merged before, not its own earlier totals.
        before = [w for w in _written(spark, output) if w != (_TOTALS, batch_id)]
        write_parquet(_newest_rows(spark, output, before), _folder(output, _TOTALS, batch_id))
        last = _newest_totals(before)
        for kind, old in [w for w in own if w[1] < last or w == (_CHANGES, last)]:
            path, fs = _file_system(spark, _folder(output, kind, old))
            fs.delete(path, True)
            own.remove((kind, old))
        own.add((_TOTALS, batch_id))

    return save


def _in_hours_of(batch: DataFrame) -> Column:
    """A condition on saved rows: those in the range of hours or days that `batch` has."""
    low, high = batch.agg(F.min("timestamp_hour"), F.max("timestamp_hour")).first()
    return F.col("timestamp_hour").between(low, high) | F.col("timestamp_hour").isNull()


def _added(counts: DataFrame, output: str, batch_id: int) -> DataFrame:
    """The groups of `counts`, whose counts are added to those that the batches before `batch_id` saved."""
    # A replayed batch doesn't add to what it saved itself.
    before = [w for w in _written(counts.sparkSession, output) if w[1] < batch_id]
    if not before:
        return counts
    saved = _newest_rows(counts.sparkSession, output, before).where(_in_hours_of(counts)).select(*counts.columns)
    both = counts.withColumn("changed", F.lit(True)).union(saved.withColumn("changed", F.lit(False)))
    sums = [F.sum(c).alias(c) for c in counts.columns if c not in REPORT_KEYS]
    return both.groupBy(*REPORT_KEYS).agg(*sums, F.max("changed").alias("changed")).where("changed").drop("changed")


def add_counts(output: str, count: Callable[[DataFrame, int], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A batch writer that keeps a report current in `output`: `count` gives the counts that a batch adds to each group."""
    save = save_changes(output)

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = count(batch, batch_id).persist(StorageLevel.DISK_ONLY)
        save(_added(counts, output, batch_id), batch_id)
        counts.unpersist()

    return add


def count_first_visits(output: str, compact_every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], DataFrame]:
    """Counts for `add_counts`: the visitors of each group whom no earlier batch had there.

    Every batch saves these visitors in a folder under `output`. The folders are merged from time to time, too."""
    folder = f"{output.rstrip('/')}/visitors"
    # Batches whose folders this run wrote and has not deleted.
    ran: set[int] = set()

    def count(batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        own = _folder(folder, _ROWS, batch_id)
        written = [w for w in _written(spark, folder) if w[1] < batch_id]
        recent = [_folder(folder, *w) for w in written if w[0] == _ROWS and w[1] > _newest_totals(written)]
        before = recent + [_folder(folder, *w) for w in written if w[0] == _TOTALS]
        visits = batch.select(*REPORT_KEYS, "visitor")
        if before:
            # Their hours are needed before they can be compared. Kept on disk, they are read and parsed once.
            visits.persist(StorageLevel.DISK_ONLY)
            earlier = spark.read.parquet(*before).where(_in_hours_of(visits))
            both = visits.withColumn("known", F.lit(False)).union(earlier.withColumn("known", F.lit(True)))
            new = both.groupBy(*REPORT_KEYS, "visitor").agg(F.max("known").alias("known")).where("NOT known").drop("known")
        else:
            new = visits.distinct()
        write_parquet(new, own)
        visits.unpersist()
        ran.add(batch_id)
        if (batch_id + 1) % compact_every == 0:
            write_parquet(spark.read.parquet(*recent, own), _folder(folder, _TOTALS, batch_id))
            # A replay of this batch needs the folders merged now, but no more those merged before.
            for old in [b for b in ran if b <= _newest_totals(written)]:
                path, fs = _file_system(spark, _folder(folder, _ROWS, old))
                fs.delete(path, True)
                ran.remove(old)
        return spark.read.parquet(own).groupBy(*REPORT_KEYS).agg(F.count(F.lit(1)).alias("unique_visitors"))

    return count


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise exc
    return query


def _report_query(
    rows: DataFrame, count: Callable[[DataFrame, int], DataFrame], checkpoint: str, output: str, name: str, available_now: bool,
) -> StreamingQuery:
    writer = rows.writeStream.option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.foreachBatch(add_counts(output, count)).start()


def _count_actions(batch: DataFrame, batch_id: int) -> DataFrame:
    return batch.groupBy(*REPORT_KEYS).agg(*action_count_columns())


def start_hourly_actions(
    spark: SparkSession, source: str, checkpoint: str, output: str, *, available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH, text_files: bool = False, wait: bool = True,
) -> StreamingQuery:
    """Hourly purchase, cart-add and view counts per product, kept current in `output`."""
    activity = read_activity(line_stream(spark, source, files_per_batch, text_files))
    rows = activity.select(*REPORT_KEYS, "action")
    return _run(_report_query(rows, _count_actions, checkpoint, output, "hourly_actions", available_now), wait)


def start_incremental_product_activity(
    spark: SparkSession, source: str, checkpoint: str, output: str, *, available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH, text_files: bool = False, wait: bool = True,
) -> StreamingQuery:
    """The daily product report (one month ahead) kept current in `output` as log files arrive."""
    activity = read_activity(line_stream(spark, source, files_per_batch, text_files))
    rows = activity.select(F.col("product"), report_bucket(F.col("timestamp_hour")).alias("timestamp_hour"), "action")
    return _run(_report_query(rows, _count_actions, checkpoint, output, "incremental_product_activity", available_now), wait)


def start_unique_visitors(
    spark: SparkSession, source: str, checkpoint: str, output: str, *, available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH, text_files: bool = False, wait: bool = True,
) -> StreamingQuery:
    """Exact distinct visitors per product and hour, kept current in `output`.

    Each (product, hour, visitor) is saved beside the report, so a
    visitor seen again in a later batch does not count twice.
    """
    activity = read_activity(line_stream(spark, source, files_per_batch, text_files))
    rows = activity.select(*REPORT_KEYS, "visitor")
    return _run(_report_query(rows, count_first_visits(output), checkpoint, output, "unique_visitors", available_now), wait)


def start_late_event_alerts(
    spark: SparkSession, source: str, checkpoint: str, output: str, *, available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH, late_ms: int = MS_PER_HOUR, wait: bool = True,
) -> StreamingQuery:
    """Activity lines more than `late_ms` behind the newest time of their log file, added to `output` by
    the batch that brings them. Each arriving file must hold whole log files.

    A batch that is repeated after a failure replaces its own alerts, so every line is flagged once. However
    old a file is when it arrives, it gives all its alerts, and nothing is remembered of it afterwards.
    """

    def save(batch: DataFrame, batch_id: int) -> None:
        write_parquet(late_event_alerts(batch, late_ms), _folder(output, _ROWS, batch_id))

    writer = line_stream(spark, source, files_per_batch).writeStream.option("checkpointLocation", checkpoint).queryName("late_event_alerts")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return _run(writer.foreachBatch(save).start(), wait)


def start_order_staging(
    spark: SparkSession, source: str, checkpoint: str, output: str, *, available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH, text_files: bool = False, wait: bool = True,
) -> StreamingQuery:
    """Parse arriving order files and append their rows (with line_id) to the
    Parquet table `output`, each row exactly once across restarts."""
    orders = read_purchase_orders(line_stream(spark, source, files_per_batch, text_files))
    writer = orders.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append").queryName("order_staging")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return _run(writer.start(output), wait)


def read_result(spark: SparkSession, output: str) -> DataFrame:
    """The current rows of a report stream, all alerts of an alert stream, or the rows staged by order staging (the
    file sink's commit log decides which files count)."""
    written = _written(spark, output)
    alerts = [_folder(output, kind, batch) for kind, batch in written if kind == _ROWS]
    if alerts:
        return spark.read.parquet(*alerts)
    return _newest_rows(spark, output, written).drop("batch") if written else spark.read.parquet(output)
