"""Structured Streaming versions of the lake's jobs.

Every job reads a table as a file stream, keeps its progress in a
checkpoint folder, and writes with an exactly-once sink:

* stateless jobs (flatten, curate) use the Parquet file sink, whose commit
  log makes a restarted query neither lose nor repeat rows;
* the fetch-health aggregate keeps windowed counts in streaming state and
  rewrites its small result table each batch;
* page ingest keeps the accepted reply of every offset in keyed state and
  rewrites only the objects of offsets whose reply changes;
* listing changes use ``foreachBatch``: each batch is stored under its batch
  id (a replayed batch overwrites itself), and the affected dates' outputs are
  recomputed from the stored batches, so late data revises earlier output and
  replays change nothing.

``run_*`` functions start a query and return it; ``drain`` processes what
is available and stops, which is how the tests and the registered queries
use them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from praia.functions.jsonvalue import accept_repeated_keys, parse_json
from praia.functions.text import is_json_object, mark_number_tokens, restore_number_tokens
from praia.functions.geo import Shoreline
from praia.jobs.layers import NEIGHBORHOOD_TEXT, read_curated
from praia.operators.curate import curate
from praia.operators.flatten import PROCESSED_COLUMNS, flatten_records
from praia.operators.states import listing_states, snapshot_dates
from praia.plans.history import snapshot_changes
from praia.sources import raw_lines
from praia.sources.feed import element_listing_id, parsed_replies
from praia.sources.raw_lines import first_offer_price


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder) as a file stream."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_flatten(lines: DataFrame, processed_dest: str, rejects_dest: str, checkpoint: str,
                available_now: bool = True) -> list[StreamingQuery]:
    """Flatten streamed raw lines into the processed layer, quarantining rejects."""
    rows = flatten_records(raw_lines.records(lines))
    bad = raw_lines.rejects(lines)

    def start(df: DataFrame, dest: str, name: str) -> StreamingQuery:
        w = df.writeStream.format("parquet").partitionBy("extracted_date").option(
            "checkpointLocation", f"{checkpoint}/{name}"
        )
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start(dest)

    return [start(rows, processed_dest, "processed"), start(bad, rejects_dest, "rejects")]


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*PROCESSED_COLUMNS)


def run_curate(rows: DataFrame, shoreline: Shoreline, curated_dest: str, checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    """Enrich streamed processed rows into the curated layer (date and neighborhood folders per batch).

    Each batch has its own folder, so that a repeated batch replaces itself.
    Rows are grouped by folder before writing, which keeps files few, and
    adaptive execution splits a dominant folder over several tasks.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = curate(batch.select(*PROCESSED_COLUMNS), shoreline).withColumn(NEIGHBORHOOD_TEXT, F.col("neighborhood"))
        out.hint("rebalance", "extracted_date", "neighborhood").write.mode("overwrite").partitionBy(
            "extracted_date", "neighborhood").parquet(f"{curated_dest}/batch={batch_id}")

    w = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_stream_curated(spark: SparkSession, path: str) -> DataFrame:
    return read_curated(spark, path)


def fetch_health(pages: DataFrame) -> DataFrame:
    """Per search and hour of fetch time: requests, failures, parseable 200s, max attempt."""
    ok_body = (F.col("status_code") == 200) & F.col("body").isNotNull() & is_json_object(F.col("body"))
    agg = pages.groupBy("search_id", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") != 200).alias("failures"),
        F.count_if(F.coalesce(ok_body, F.lit(False))).alias("ok"),
        F.max("attempt").alias("max_attempt"),
    )
    return agg.select(
        "search_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "requests", "failures", "ok", "max_attempt",
    )


def run_fetch_health(pages: DataFrame, dest: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the hourly health table current; no window is ever dropped (no watermark)."""

    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(dest)

    w = fetch_health(pages).writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _accept(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The offset's reply if it is fetched earlier than the one accepted before; the state keeps when that was, and its id."""
    best, found = state.getOption, None
    for batch in batches:
        for row in batch.itertuples(index=False):
            order = (row.fetched_us, row.page_id)
            if best is None or order < tuple(best):
                best, found = order, row.records
    if found is not None:
        state.update(best)
        yield pd.DataFrame([(*key, found)], columns=["extracted_date", "search", "request_offset", "value"])


def run_page_ingest(pages: DataFrame, raw_dest: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land the accepted reply of every offset as JSON Lines, one object per offset.

    Spark keeps per offset only when its accepted reply was fetched, and its
    id.  A reply fetched earlier, however late it arrives, displaces the one
    landed before it by overwriting its object; objects of other offsets are
    not touched.  A batch that is run again overwrites its own objects.
    """
    marked = parsed_replies(pages.withColumn("body", mark_number_tokens(F.col("body")))).where(F.col("listings").isNotNull())
    records = F.array_join(F.transform("listings", lambda x: restore_number_tokens(F.to_json(x))), "\n")
    offsets = marked.select("run_date", "search_id", "request_offset", F.expr("unix_micros(cast(fetched_at as timestamp))").alias("fetched_us"),
                            "page_id", records.alias("records")).groupBy("run_date", "search_id", "request_offset")
    accepted = offsets.applyInPandasWithState(
        _accept, "extracted_date date, search string, request_offset bigint, value string",
        "fetched_us bigint, page_id bigint", "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, _epoch: int) -> None:
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("extracted_date", "search", "request_offset").text(raw_dest))

    w = accepted.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_ingested(spark: SparkSession, raw_dest: str) -> DataFrame:
    """The landed records with their place in the feed; an offset's object holds its records in order."""
    accept_repeated_keys(spark)
    kinds = "value string, extracted_date date, search string, request_offset bigint"
    objects = spark.read.schema(kinds).text(raw_dest, wholetext=True)
    lines = objects.select(F.col("search").alias("search_id"), F.col("extracted_date").alias("run_date"), "request_offset",
                           F.posexplode(F.split("value", "\n")).alias("position", "record"))
    return lines.where("record <> ''").select("search_id", "run_date", "request_offset", "position",
                                              element_listing_id(parse_json(F.col("record"))).alias("listing_id"), "record")


def run_listing_changes(lines: DataFrame, states_dest: str, changes_dest: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Emit new, removed and repriced listings as snapshot dates fill in.

    Listing states per batch are stored under the batch id, with the dates
    that hold any record; the changes of every date the batch touches, and of
    the date after each, are then recomputed from the stored states of these
    dates and the ones before, and stored under the batch id together with
    the list of dates recomputed.  Readers take each date from the
    latest batch that recomputed it, so late lines revise (or empty) a
    date's changes and a replayed batch overwrites its own output.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        recs = raw_lines.records(batch)
        st = listing_states(recs, price=first_offer_price(F.col("doc")), u=F.struct(
            F.try_variant_get(F.col("doc"), "$.listing.updatedAt", "string").alias("u"), F.col("text").alias("t")
        )).withColumn("batch", F.lit(epoch))
        (st.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("extracted_date", "batch").parquet(states_dest))
        (recs.select("extracted_date").where("extracted_date is not null").distinct().withColumn("batch", F.lit(epoch))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch").parquet(f"{changes_dest}/seen"))
        seen = spark.read.schema("extracted_date date, batch bigint").parquet(f"{changes_dest}/seen")
        touched = {r.extracted_date for r in seen.where(F.col("batch") == epoch).collect()}
        if not touched:
            return
        # One entry per snapshot date: a calendar-sized list.
        days = [r.extracted_date for r in seen.select("extracted_date").distinct().orderBy("extracted_date").collect()]
        before = dict(zip(days[1:], days))
        revised = [d for d in days if d in touched or before.get(d) in touched]
        needed = {*revised, *(before[d] for d in revised if d in before)}
        stored = spark.read.schema(st.schema).parquet(states_dest).where(F.col("extracted_date").isin(needed))
        best = stored.groupBy("listing_id", "extracted_date").agg(F.max_by("price", "u").alias("price"))
        affected = spark.createDataFrame([(d, epoch) for d in revised], "extracted_date date, batch bigint")
        changes = snapshot_changes(best, snapshot_dates(seen)).join(
            affected, "extracted_date", "left_semi").withColumn("batch", F.lit(epoch))
        (changes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch").parquet(f"{changes_dest}/rows"))
        (affected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch").parquet(f"{changes_dest}/dates"))

    w = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_changes(spark: SparkSession, changes_dest: str) -> DataFrame:
    """Each date's changes from the latest batch that recomputed that date."""
    latest = spark.read.schema("extracted_date date, batch bigint").parquet(f"{changes_dest}/dates").groupBy(
        "extracted_date").agg(F.max("batch").alias("batch"))
    rows = spark.read.schema(
        "extracted_date date, listing_id string, change string, old_price decimal(14,2), "
        "new_price decimal(14,2), batch bigint"
    ).parquet(f"{changes_dest}/rows")
    return rows.join(latest, ["extracted_date", "batch"], "left_semi").select(
        "extracted_date", "listing_id", "change", "old_price", "new_price"
    )
