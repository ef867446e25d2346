"""Continuously running, checkpointed joins over the topic tables.

Every job reads its topics with ``readStream`` (any file format Spark reads;
parquet here) and tracks its progress in a streaming checkpoint, so a stopped
job resumes where it left off.

Window joins run as one ``foreachBatch`` step per micro-batch that decides
lateness in arrival order and joins the batch with the records still within
reach of the window (``streaming.window``). Lookups and table joins run as
one ``foreachBatch`` step against the current table, of which a micro-batch
reads and rewrites only what it changes (``streaming.changelog``). Both use the batch operators, so a busy key is
split over many tasks within every micro-batch, and both publish each
micro-batch exactly once through per-batch folders and commit markers
(``streaming.commits``).

Spark's own watermarked stream-stream join (``native_window_join``) keeps
both sides in Spark's state store and appends through Spark's file sink.

Each public job runs its queries until all available input is processed
(``availableNow``) and returns the result folder's rows; ``start_*``
functions return the running queries for continuous operation.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from joinloom.functions.values import NORMAL_KEY_SQL, Joiner, KeyMapper, arrow_joiner, format_pair, identity_key, normalizing_key
from joinloom.operators.lookup import DEFAULT_MAX_BROADCAST_BYTES, measure_table
from joinloom.operators.tables import final_records
from joinloom.streaming.arrival import InArrivalOrder
from joinloom.streaming.changelog import CurrentTableBatches, PreloadedLookupBatches, lookup_compute, read_table, table_join_compute
from joinloom.streaming.commits import exists, is_file
from joinloom.plans.common import JOIN_WINDOW_MS
from joinloom.plans.lookup_jobs import GLOBAL_PRELOADED_LEFT_SQL, LOOKUP_RECORDS_SQL, TABLE_LOOKUP_INNER_SQL, TABLE_LOOKUP_LEFT_SQL
from joinloom.plans.quality_jobs import STREAM_SIDES_SQL
from joinloom.plans.table_jobs import CHANGELOG_RECORDS_SQL, TABLE_JOIN_INNER_SQL, TABLE_JOIN_OUTER_SQL, TABLE_SNAPSHOT_SQL
from joinloom.session import new_output_dir
from joinloom.sources.topics import (
    CLICK_CHANGELOG,
    CLICK_STREAM,
    TOPIC_SCHEMA,
    VIEW_CHANGELOG,
    VIEW_STREAM,
    as_records,
    table_path,
    ts_ms,
)
from joinloom.streaming.window import AttributionBatches, WindowJoinBatches, read_attributions


def _kept_join_sql(select: str, key: str = "key", separator: str = ", ", missing: str = "null") -> str:
    kept = STREAM_SIDES_SQL.rstrip() + f""",
     v AS (SELECT seq, {key} AS key, value, ts_ms FROM l WHERE side = 'view' AND NOT coalesce(late, false)),
     c AS (SELECT seq, {key} AS key, value, ts_ms FROM l WHERE side = 'click' AND NOT coalesce(late, false)),
     pairs AS (SELECT v.key, v.seq AS view_seq, c.seq AS click_seq, v.value || '{separator}' || c.value AS value,
                      greatest(v.ts_ms, c.ts_ms) AS ts_ms
               FROM v JOIN c ON v.key = c.key AND abs(v.ts_ms - c.ts_ms) <= 10000),
     vpad AS (SELECT key, seq AS view_seq, CAST(NULL AS BIGINT) AS click_seq, value || '{separator}{missing}' AS value, ts_ms FROM v
              WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.key = v.key AND c.seq < v.seq AND abs(v.ts_ms - c.ts_ms) <= 10000)),
     cpad AS (SELECT key, CAST(NULL AS BIGINT) AS view_seq, seq AS click_seq, '{missing}{separator}' || value AS value, ts_ms FROM c
              WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.key = c.key AND v.seq < c.seq AND abs(v.ts_ms - c.ts_ms) <= 10000)),
     gate_in AS (SELECT *, greatest(view_seq, click_seq) AS pos1, least(view_seq, click_seq) AS pos2 FROM pairs
                 UNION ALL SELECT *, click_seq, click_seq FROM cpad),
     gated AS (SELECT *, lag(arm, 1, false) OVER (PARTITION BY key ORDER BY pos1, pos2) AS prev_arm
               FROM (SELECT *, contains(value, 'null') AS arm FROM gate_in) g)
"""
    return kept + select


WINDOW_JOIN_INNER_STREAM_SQL = _kept_join_sql("SELECT * FROM pairs")
WINDOW_JOIN_LEFT_STREAM_SQL = _kept_join_sql("SELECT * FROM pairs UNION ALL SELECT * FROM vpad")
WINDOW_JOIN_OUTER_STREAM_SQL = _kept_join_sql("SELECT * FROM pairs UNION ALL SELECT * FROM vpad UNION ALL SELECT * FROM cpad")
WINDOW_JOIN_GATED_STREAM_SQL = _kept_join_sql(
    "SELECT key, view_seq, click_seq, value, ts_ms FROM gated WHERE NOT arm AND NOT prev_arm"
)
WINDOW_JOIN_CUSTOM_STREAM_SQL = _kept_join_sql(
    "SELECT * FROM pairs UNION ALL SELECT * FROM vpad UNION ALL SELECT * FROM cpad", NORMAL_KEY_SQL, " -> ", ""
)
CLICK_ATTRIBUTION_STREAM_SQL = _kept_join_sql("""
SELECT key, click_seq, view_seq, gap_ms
FROM (SELECT c.key, c.seq AS click_seq, v.seq AS view_seq, c.ts_ms - v.ts_ms AS gap_ms,
             row_number() OVER (PARTITION BY c.seq ORDER BY v.ts_ms DESC, v.seq DESC) AS place
      FROM v JOIN c ON v.key = c.key AND v.ts_ms BETWEEN c.ts_ms - 10000 AND c.ts_ms) best
WHERE place = 1
""")
VIEW_ENRICHMENT_SERVICE_SQL = TABLE_LOOKUP_INNER_SQL
GLOBAL_LOOKUP_LIVE_STREAM_SQL = LOOKUP_RECORDS_SQL + """
SELECT key, view_seq, t_seq AS click_seq, view_value || ' -> ' || t_value AS value, view_ts AS ts_ms FROM mapped WHERE t_value IS NOT NULL
"""
TABLE_JOIN_CUSTOM_STREAM_SQL = CHANGELOG_RECORDS_SQL.replace("DISTINCT seq, key,", f"DISTINCT seq, {NORMAL_KEY_SQL} AS key,") + """
SELECT key, seq, CASE WHEN coalesce(v, c) IS NOT NULL THEN coalesce(v, '') || ' -> ' || coalesce(c, '') END AS value,
       greatest(v_ts, c_ts) AS ts_ms
FROM state WHERE coalesce(v, c, vb, cb) IS NOT NULL
"""
TABLE_LOOKUP_STREAM_SQL = TABLE_LOOKUP_LEFT_SQL
GLOBAL_LOOKUP_STREAM_SQL = GLOBAL_PRELOADED_LEFT_SQL
TABLE_JOIN_OUTER_STREAM_SQL = TABLE_JOIN_OUTER_SQL
TABLE_JOIN_SERVICE_SQL = TABLE_JOIN_INNER_SQL
TABLE_MATERIALIZE_STREAM_SQL = TABLE_SNAPSHOT_SQL
RESULT_TOPIC_WRITE_SQL = TABLE_JOIN_OUTER_SQL

JOINED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("view_seq", T.LongType()),
        T.StructField("click_seq", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)


# Sources --------------------------------------------------------------------------------


def path_exists(spark: SparkSession, path: str) -> bool:
    return exists(spark, path)


def topic_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A topic table as a stream with the record schema: a folder of files, or one file."""
    reader = spark.readStream.format(fmt).schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, location):
        return reader.option("pathGlobFilter", posixpath.basename(location)).load(posixpath.dirname(location))
    return reader.load(location)


def _tagged(df: DataFrame, side: str, require_value: bool) -> DataFrame:
    cond = F.col("key").isNotNull()
    if require_value:
        cond = cond & F.col("value").isNotNull()
    return df.where(cond).select(F.lit(side).alias("side"), "key", "seq", "value", ts_ms("ts").alias("ts_ms"))


def arrivals(df: DataFrame, side: str, require_value: bool, key_mapper: KeyMapper = identity_key) -> DataFrame:
    """Tagged records under their mapped key; unusable ones have no key and only mark how far the topic has landed."""
    usable = F.col("key").isNotNull()
    if require_value:
        usable = usable & F.col("value").isNotNull()
    key = F.when(usable, key_mapper(F.col("key"), F.col("value")))
    return df.select(F.lit(side).alias("side"), key.alias("key"), "seq", F.when(usable, F.col("value")).alias("value"), ts_ms("ts").alias("ts_ms"))


@dataclass
class StreamRun:
    """Locations of one streaming job: results, checkpoints and side folders."""

    root: str

    def __post_init__(self):
        self.root = self.root.rstrip("/")

    def at(self, name: str) -> str:
        return f"{self.root}/{name}"


def _run_dir(spark: SparkSession, job: str, out_dir: str | None) -> StreamRun:
    return StreamRun(new_output_dir(spark, job, out_dir))


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# Window joins ---------------------------------------------------------------------------


def start_window_join(
    spark: SparkSession,
    views: DataFrame,
    clicks: DataFrame,
    run: StreamRun,
    how: str,
    window_ms: int = JOIN_WINDOW_MS,
    grace_ms: int = 0,
    available_now: bool = False,
    interval: str = "10 seconds",
    rows_per_block: int | None = None,
    key_mapper: KeyMapper = identity_key,
    joiner: Joiner = format_pair,
) -> StreamingQuery:
    """Start the streaming window join (``inner``, ``left``, ``outer`` or ``gated``) over two record streams.

    Results go to ``run.at("result")``, late records to ``run.at("late")``.
    Records join under their mapped key; in left and outer joins a side of
    ``joiner`` can be NULL.
    """
    step = InArrivalOrder(run.root, ("view", "click"), WindowJoinBatches(run.root, how, window_ms, grace_ms, rows_per_block, joiner))
    return _start(stream_arrivals(views, clicks, key_mapper), step, run.at("checkpoints/join"), available_now, interval)


def stream_arrivals(views: DataFrame, clicks: DataFrame, key_mapper: KeyMapper = identity_key) -> DataFrame:
    return arrivals(views, "view", True, key_mapper).unionByName(arrivals(clicks, "click", True, key_mapper))


def _start(records: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = records.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def run_through(records: DataFrame, step: InArrivalOrder, checkpoint: str, inputs_complete: bool) -> None:
    """Process all available input; with ``inputs_complete`` also what still waits for slower topics."""
    _await([_start(records, step, checkpoint, True, "")])
    if inputs_complete:
        step.finish(records.sparkSession)


def _window_job(
    spark, source_dir, how, job, out_dir, window_ms, grace_ms, max_files_per_trigger, inputs_complete,
    key_mapper: KeyMapper = identity_key, joiner: Joiner = format_pair,
) -> DataFrame:
    run = _run_dir(spark, job, out_dir)
    views = topic_stream(spark, table_path(source_dir, VIEW_STREAM), max_files_per_trigger)
    clicks = topic_stream(spark, table_path(source_dir, CLICK_STREAM), max_files_per_trigger)
    step = InArrivalOrder(run.root, ("view", "click"), WindowJoinBatches(run.root, how, window_ms, grace_ms, joiner=joiner))
    run_through(stream_arrivals(views, clicks, key_mapper), step, run.at("checkpoints/join"), inputs_complete)
    return read_result(spark, run.at("result"), JOINED_SCHEMA)


def read_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def window_join_inner_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    window_ms: int = JOIN_WINDOW_MS,
    grace_ms: int = 0,
    max_files_per_trigger: int | None = None,
    inputs_complete: bool = True,
) -> DataFrame:
    """The view-click window join run as a stream, late records left out, resumable from its checkpoint."""
    return _window_job(spark, source_dir, "inner", "window_join_inner_stream", out_dir, window_ms, grace_ms, max_files_per_trigger, inputs_complete)


def window_join_left_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    window_ms: int = JOIN_WINDOW_MS,
    grace_ms: int = 0,
    max_files_per_trigger: int | None = None,
    inputs_complete: bool = True,
) -> DataFrame:
    """The left window join with eager view padding, run as a stream."""
    return _window_job(spark, source_dir, "left", "window_join_left_stream", out_dir, window_ms, grace_ms, max_files_per_trigger, inputs_complete)


def window_join_outer_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    window_ms: int = JOIN_WINDOW_MS,
    grace_ms: int = 0,
    max_files_per_trigger: int | None = None,
    inputs_complete: bool = True,
) -> DataFrame:
    """The full outer window join with eager padding of both sides, run as a stream."""
    return _window_job(spark, source_dir, "outer", "window_join_outer_stream", out_dir, window_ms, grace_ms, max_files_per_trigger, inputs_complete)


def window_join_gated_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    window_ms: int = JOIN_WINDOW_MS,
    grace_ms: int = 0,
    max_files_per_trigger: int | None = None,
    inputs_complete: bool = True,
) -> DataFrame:
    """The gated click-view window join run as a stream, the gate flag kept in checkpointed state."""
    return _window_job(spark, source_dir, "gated", "window_join_gated_stream", out_dir, window_ms, grace_ms, max_files_per_trigger, inputs_complete)


def window_join_custom_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    window_ms: int = JOIN_WINDOW_MS,
    grace_ms: int = 0,
    max_files_per_trigger: int | None = None,
    inputs_complete: bool = True,
    key_mapper: KeyMapper = normalizing_key,
    joiner: Joiner = arrow_joiner,
) -> DataFrame:
    """The streaming outer window join under the caller's key mapper, with a joiner that handles a missing side."""
    return _window_job(
        spark, source_dir, "outer", "window_join_custom_stream", out_dir, window_ms, grace_ms, max_files_per_trigger, inputs_complete,
        key_mapper, joiner,
    )


def click_attribution_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    window_ms: int = JOIN_WINDOW_MS,
    max_files_per_trigger: int | None = None,
    inputs_complete: bool = True,
) -> DataFrame:
    """Each click's latest view in the window before it, one current row per click, revised as better views arrive."""
    run = _run_dir(spark, "click_attribution_stream", out_dir)
    views = topic_stream(spark, table_path(source_dir, VIEW_STREAM), max_files_per_trigger)
    clicks = topic_stream(spark, table_path(source_dir, CLICK_STREAM), max_files_per_trigger)
    step = InArrivalOrder(run.root, ("view", "click"), AttributionBatches(run.root, window_ms))
    run_through(stream_arrivals(views, clicks), step, run.at("checkpoints/join"), inputs_complete)
    return read_attributions(spark, run.root)


# Table-side streams ---------------------------------------------------------------------


def _changelog_arrivals(views: DataFrame, clicks: DataFrame, key_mapper: KeyMapper = identity_key) -> DataFrame:
    return arrivals(views, "view", False, key_mapper).unionByName(arrivals(clicks, "click", False, key_mapper))


def _table_join_step(
    root: str, how: str, joiner: Joiner = format_pair, result_dir: str | None = None, rows_per_block: int | None = None
) -> InArrivalOrder:
    sides = ("view", "click")
    compute = table_join_compute(how, joiner)
    return InArrivalOrder(root, sides, CurrentTableBatches(root, compute, sides, rows_per_block, result_dir=result_dir))


def start_materialize(
    spark: SparkSession, changelog: DataFrame, table_dir: str, checkpoint: str, available_now: bool = False, interval: str = "10 seconds"
) -> StreamingQuery:
    """Start keeping a table current from a streaming changelog source; ``read_table(spark, table_dir)`` reads it.

    Each micro-batch makes one version of the table and writes only the buckets it changes.
    """
    return _start(_tagged(changelog, "table", False), CurrentTableBatches(table_dir, None, ("table",)), checkpoint, available_now, interval)


def table_materialize_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the click table current from its topic, one table version per micro-batch; return the latest."""
    run = _run_dir(spark, "table_materialize_stream", out_dir)
    clicks = topic_stream(spark, table_path(source_dir, CLICK_CHANGELOG), max_files_per_trigger)
    _await([start_materialize(spark, clicks, run.at("table"), run.at("checkpoints/table"), available_now=True)])
    return read_table(spark, run.at("table"))


def _table_join_job(
    spark: SparkSession, source_dir: str, job: str, how: str, out_dir, max_files_per_trigger, inputs_complete,
    key_mapper: KeyMapper = identity_key, joiner: Joiner = format_pair,
) -> DataFrame:
    run = _run_dir(spark, job, out_dir)
    views = topic_stream(spark, table_path(source_dir, VIEW_CHANGELOG), max_files_per_trigger)
    clicks = topic_stream(spark, table_path(source_dir, CLICK_CHANGELOG), max_files_per_trigger)
    step = _table_join_step(run.root, how, joiner)
    run_through(_changelog_arrivals(views, clicks, key_mapper), step, run.at("checkpoints/step"), inputs_complete)
    return read_result(spark, run.at("result"), CHANGE_SCHEMA)


def table_join_outer_stream(
    spark: SparkSession, source_dir: str, out_dir: str | None = None,
    max_files_per_trigger: int | None = None, inputs_complete: bool = True,
) -> DataFrame:
    """The full outer table join run continuously over both changelog topics."""
    return _table_join_job(spark, source_dir, "table_join_outer_stream", "outer", out_dir, max_files_per_trigger, inputs_complete)


def table_join_custom_stream(
    spark: SparkSession, source_dir: str, out_dir: str | None = None,
    max_files_per_trigger: int | None = None, inputs_complete: bool = True,
    key_mapper: KeyMapper = normalizing_key, joiner: Joiner = arrow_joiner,
) -> DataFrame:
    """The streaming outer table join in which all keys that map to the same one share a table entry."""
    return _table_join_job(
        spark, source_dir, "table_join_custom_stream", "outer", out_dir, max_files_per_trigger, inputs_complete, key_mapper, joiner
    )


def result_topic_write(
    spark: SparkSession, source_dir: str, out_dir: str | None = None,
    max_files_per_trigger: int | None = None, inputs_complete: bool = True,
) -> DataFrame:
    """Publish the outer table join's change rows as keyed records with tombstones, exactly once."""
    return _table_join_job(spark, source_dir, "result_topic_write", "outer", out_dir, max_files_per_trigger, inputs_complete)


def start_table_join_service(
    spark: SparkSession,
    view_topic: str,
    click_topic: str,
    result_dir: str,
    checkpoint_dir: str,
    how: str = "inner",
    available_now: bool = False,
    interval: str = "10 seconds",
) -> tuple[StreamingQuery, InArrivalOrder]:
    """The long-running service: both tables kept current and every change of their join published.

    ``view_topic`` and ``click_topic`` are changelog locations. Change rows go
    to ``result_dir``. Everything a restart needs lives in ``checkpoint_dir``, also the tables:
    ``read_table(spark, checkpoint_dir, "view")`` and ``"click"``. Returns the running query and its
    step, whose ``finish`` releases waiting records once the inputs are complete.
    """
    step = _table_join_step(checkpoint_dir, how, result_dir=result_dir)
    records = _changelog_arrivals(topic_stream(spark, view_topic), topic_stream(spark, click_topic))
    return _start(records, step, f"{checkpoint_dir.rstrip('/')}/query", available_now, interval), step


def table_join_service(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, inputs_complete: bool = True
) -> DataFrame:
    """Run the service over all available input and return the published change rows."""
    run = _run_dir(spark, "table_join_service", out_dir)
    topics = table_path(source_dir, VIEW_CHANGELOG), table_path(source_dir, CLICK_CHANGELOG)
    query, step = start_table_join_service(spark, *topics, run.at("result"), run.at("checkpoint"), available_now=True)
    _await([query])
    if inputs_complete:
        step.finish(spark)
    return read_result(spark, run.at("result"), CHANGE_SCHEMA)


def _preloaded(spark: SparkSession, click_topic: str, folder: str, max_broadcast_bytes: int) -> DataFrame:
    """The click table as it stood at the first start: loaded and written once, then read again by every restart."""
    if not exists(spark, f"{folder}/_SUCCESS"):
        records = as_records(spark.read.schema(TOPIC_SCHEMA).parquet(click_topic), require_value=False)
        final_records(records).write.mode("overwrite").parquet(folder)
    table = spark.read.parquet(folder)
    return F.broadcast(table) if measure_table(table).bytes <= max_broadcast_bytes else table


def start_view_enrichment(
    spark: SparkSession,
    view_topic: str,
    click_topic: str,
    result_dir: str,
    checkpoint_dir: str,
    how: str = "inner",
    preloaded: bool = False,
    replicated: bool = False,
    key_mapper: KeyMapper = identity_key,
    joiner: Joiner = format_pair,
    available_now: bool = False,
    interval: str = "10 seconds",
    max_files_per_trigger: int | None = None,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> tuple[StreamingQuery, InArrivalOrder | None]:
    """Start enriching arriving views from the click table, until stopped.

    ``how`` is ``inner`` (views that find a value) or ``left`` (all views). The
    click table is kept current from its topic and each view sees it as it
    stood on arrival; with ``preloaded`` it is loaded whole before the first
    view and stays as it is. With ``replicated`` the current table's records
    are copied to every task. Rows are appended to ``result_dir``;
    ``checkpoint_dir`` holds what a restart needs. Returns the running query,
    and the step whose ``finish`` releases waiting views once the inputs are complete.
    """
    views = topic_stream(spark, view_topic, max_files_per_trigger)
    query_dir = f"{checkpoint_dir.rstrip('/')}/query"
    if preloaded:
        table = _preloaded(spark, click_topic, f"{checkpoint_dir.rstrip('/')}/snapshot", max_broadcast_bytes)
        lookup = PreloadedLookupBatches(checkpoint_dir, table, how, key_mapper, joiner, result_dir)
        return _start(_tagged(views, "view", True), lookup, query_dir, available_now, interval), None
    clicks = topic_stream(spark, click_topic, max_files_per_trigger)
    compute = lookup_compute(how, key_mapper, joiner, replicated)
    looked_up = key_mapper(F.col("key"), F.col("value"))
    lookup = CurrentTableBatches(checkpoint_dir, compute, ("click",), looked_up=looked_up, result_dir=result_dir)
    step = InArrivalOrder(checkpoint_dir, ("view", "click"), lookup)
    records = arrivals(views, "view", True).unionByName(arrivals(clicks, "click", False))
    return _start(records, step, query_dir, available_now, interval), step


def _enrichment_job(spark: SparkSession, source_dir: str, job: str, out_dir: str | None, inputs_complete: bool = True, **options) -> DataFrame:
    run = _run_dir(spark, job, out_dir)
    topics = table_path(source_dir, VIEW_STREAM), table_path(source_dir, CLICK_CHANGELOG)
    query, step = start_view_enrichment(spark, *topics, run.at("result"), run.at("checkpoint"), available_now=True, **options)
    _await([query])
    if inputs_complete and step is not None:
        step.finish(spark)
    return read_result(spark, run.at("result"), JOINED_SCHEMA)


def table_lookup_stream(
    spark: SparkSession, source_dir: str, out_dir: str | None = None,
    max_files_per_trigger: int | None = None, inputs_complete: bool = True,
) -> DataFrame:
    """Continuous left lookup of arriving views in the click table kept current from its topic."""
    options = {"how": "left", "max_files_per_trigger": max_files_per_trigger}
    return _enrichment_job(spark, source_dir, "table_lookup_stream", out_dir, inputs_complete, **options)


def global_lookup_stream(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES
) -> DataFrame:
    """Continuous left lookup of arriving views in a click table loaded once at start, broadcast when its size allows."""
    options = {"how": "left", "preloaded": True, "max_broadcast_bytes": max_broadcast_bytes}
    return _enrichment_job(spark, source_dir, "global_lookup_stream", out_dir, **options)


def global_lookup_live_stream(
    spark: SparkSession, source_dir: str, out_dir: str | None = None,
    max_files_per_trigger: int | None = None, inputs_complete: bool = True,
    key_mapper: KeyMapper = normalizing_key, joiner: Joiner = arrow_joiner,
) -> DataFrame:
    """Continuous inner lookup of views in a replicated click table that keeps changing, under the caller's key mapper."""
    options = {"replicated": True, "max_files_per_trigger": max_files_per_trigger, "key_mapper": key_mapper, "joiner": joiner}
    return _enrichment_job(spark, source_dir, "global_lookup_live_stream", out_dir, inputs_complete, **options)


def view_enrichment_service(
    spark: SparkSession, source_dir: str, out_dir: str | None = None,
    max_files_per_trigger: int | None = None, inputs_complete: bool = True,
) -> DataFrame:
    """Run the enrichment service over all available input: every view that finds a value in the current click table."""
    return _enrichment_job(
        spark, source_dir, "view_enrichment_service", out_dir, inputs_complete, max_files_per_trigger=max_files_per_trigger
    )


# Spark's own stream-stream join ----------------------------------------------------------


def native_window_join(views: DataFrame, clicks: DataFrame, window_ms: int = JOIN_WINDOW_MS, grace_ms: int = 0) -> DataFrame:
    """The inner window join as Spark's stream-stream join on an event-time range, with watermarks.

    Spark keeps both sides in its state store and evicts records once the
    watermark (greatest event time seen minus ``window_ms + grace_ms``) has
    passed them; records older than the watermark are dropped as late. Unlike
    the arrival-order lateness of ``start_window_join`` this decision is made
    per micro-batch, so it is the choice when approximate lateness is good
    enough. Replayed copies are dropped while their ``seq`` is within the
    watermark.
    """
    delay = f"{int(window_ms) + int(grace_ms)} milliseconds"

    def side(df: DataFrame, prefix: str) -> DataFrame:
        timed = df.select(
            F.col("key").alias(f"{prefix}_key"),
            F.col("seq").alias(f"{prefix}_seq"),
            F.col("value").alias(f"{prefix}_value"),
            F.col("ts_ms").alias(f"{prefix}_ts_ms"),
            F.timestamp_millis("ts_ms").alias(f"{prefix}_time"),
        ).withWatermark(f"{prefix}_time", delay)
        return timed.dropDuplicatesWithinWatermark([f"{prefix}_seq"])

    # As in the batch join, the key is extended by a time bucket, so each probe
    # scans only a few seconds of a busy key's buffered records instead of all
    # of them. A click is copied into every bucket that its window reaches: two,
    # as buckets are two windows wide, which keeps fewer copies than narrower ones.
    width = max(2 * int(window_ms), 1)
    v = side(views, "v").withColumn("v_b", F.floor(F.col("v_ts_ms") / F.lit(width)))
    first, last = (F.floor((F.col("c_ts_ms") + F.lit(reach)) / F.lit(width)) for reach in (-int(window_ms), int(window_ms)))
    c = side(clicks, "c").withColumn("c_b", F.explode(F.sequence(first, last)))
    window = F.expr(f"INTERVAL {int(window_ms)} MILLISECONDS")
    joined = v.join(
        c,
        (F.col("v_key") == F.col("c_key"))
        & (F.col("v_b") == F.col("c_b"))
        & (F.col("c_time") >= F.col("v_time") - window)
        & (F.col("c_time") <= F.col("v_time") + window),
        "inner",
    )
    return joined.select(
        F.col("v_key").alias("key"),
        F.col("v_seq").alias("view_seq"),
        F.col("c_seq").alias("click_seq"),
        F.concat(F.col("v_value"), F.lit(", "), F.col("c_value")).alias("value"),
        F.greatest("v_ts_ms", "c_ts_ms").alias("ts_ms"),
    )


# Both sides of a large backlog do not fit in the executors' heap, where Spark keeps state by default.
DISK_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_with_disk_state(spark: SparkSession, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query whose state lies in RocksDB on the executors' disks, unless the session names a state store."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        return start()
    before = {name: spark.conf.get(name, None) for name in DISK_STATE_CONF}
    try:
        for name, value in DISK_STATE_CONF.items():
            spark.conf.set(name, value if before[name] is None else before[name])
        return start()  # the query keeps the settings that it starts with
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)


def join_window(spark: SparkSession, source_dir: str, out_dir: str | None = None, window_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """The view-click window join run as Spark's own watermarked stream-stream join, appended to a result folder."""
    run = _run_dir(spark, "join_window", out_dir)
    views = _tagged(topic_stream(spark, table_path(source_dir, VIEW_STREAM)), "view", True).drop("side")
    clicks = _tagged(topic_stream(spark, table_path(source_dir, CLICK_STREAM)), "click", True).drop("side")
    rows = native_window_join(views, clicks, window_ms)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", run.at("result"))
        .option("checkpointLocation", run.at("checkpoints/join"))
        .outputMode("append")
    )
    _await([start_with_disk_state(spark, _trigger(writer, True, "10 seconds").start)])
    return read_result(spark, run.at("result"), JOINED_SCHEMA)
