"""Streaming table loads for prices, name lists and NPS responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month
from tallyhouse.names import downloads
from tallyhouse.nps.score import get_latest_answers, score_by_period
from tallyhouse.prices import bars
from tallyhouse.prices.loads import (
    read_initial_prices,
    get_price_table,
    quarantine_unparseable_rows,
    upsert_bars,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources.raw import RawTables, Source
from tallyhouse.streaming.runs import MicroBatch, process_available_batches
from tallyhouse.tables.relation import Relation
from tallyhouse.tables.warehouse import Warehouse


def price_daily_stream_upsert(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    files_per_batch: int | None = None,
    table: str = "stock_info",
) -> DataFrame:
    """Upsert newly fetched bars into the price table, resuming from the last checkpoint.

    Bars are versioned by fetch time, so late data never overwrites a newer bar and the result
    matches a single `price_incremental_upsert` over all the input.
    """
    raw = RawTables(spark, source)
    warehouse = Warehouse(spark, schema)
    price_table = get_price_table(warehouse, table)

    def process_batch(batch: MicroBatch) -> None:
        quarantine_unparseable_rows(warehouse, table, batch.rows)
        upsert_bars(
            price_table,
            bars.parse_fetched_bars(batch.rows),
            read_initial_prices(raw),
            batch.stream_id,
        )

    return process_available_batches(
        raw.stream("price_history", files_per_batch),
        warehouse,
        price_table,
        process_batch,
    )


def stream_name_gender_refresh(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Replace a source's rows in `source_names` whenever a newer accepted download arrives.

    Records are appended to `source_records` with their download's `file_id` and never updated.
    `source_downloads` tracks each source's current download, even if it is empty, so an older
    download that arrives late has no effect. The `source_names` view exposes the records of the
    current downloads. Malformed input is listed in `source_names_malformed`.
    """
    raw = RawTables(spark, source)
    warehouse = Warehouse(spark, schema)
    names_view = Relation(spark, warehouse.schema, "source_names")
    records_table = warehouse.published("source_records")
    malformed_table = warehouse.published("source_names_malformed")
    downloads_table = warehouse.layered(
        "source_downloads", "source_path", {"newest": "max"}, ["newest.*"]
    )

    def process_batch(batch: MicroBatch) -> None:
        validation_results = downloads.assess(batch.rows)
        batch.append_once(malformed_table, downloads.malformed(validation_results))

        new_downloads = downloads.newest_accepted(validation_results)
        if downloads_table.has_rows():
            existing = materialize(
                downloads_table.rows_of(
                    validation_results.select("source_path").distinct()
                )
            )
            candidates = validation_results.unionByName(
                existing, allowMissingColumns=True
            )
            new_downloads = downloads.newest_accepted(candidates).join(
                existing, "file_id", "left_anti"
            )
        new_downloads = materialize(new_downloads)
        new_files = batch.rows.join(new_downloads, "file_id", "left_semi").drop(
            "fetched_at"
        )
        batch.append_once(records_table, downloads.records(new_files))
        batch.append_once(
            downloads_table,
            new_downloads.withColumn("newest", F.struct("fetched_at", "file_id")),
        )
        names_view.ensure_view(
            f"SELECT source_path, {', '.join(downloads.FIELDS)} FROM {records_table.identifier} "
            f"LEFT SEMI JOIN {downloads_table.identifier} USING (file_id)"
        )
        if downloads_table.fold_if_due():
            current_records = records_table.read().join(
                downloads_table.read(), "file_id", "left_semi"
            )
            records_table.replace(current_records, labels=records_table.labels())

    return process_available_batches(
        raw.stream("name_gender_files", files_per_batch),
        warehouse,
        names_view,
        process_batch,
    )


def stream_nps_score(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain monthly scores in `nps_monthly`, handling late, duplicate and updated responses.

    `nps_answers` holds the latest response per ID. Each batch rewrites and rescores only the months
    of its own responses and the months holding an earlier response for one of its IDs.
    """
    raw = RawTables(spark, source)
    warehouse = Warehouse(spark, schema)
    month = format_month("created_at")
    answers_table = warehouse.published("nps_answers", month)
    scores_table = warehouse.published("nps_monthly", F.col("month"))

    def process_batch(batch: MicroBatch) -> None:
        candidates = batch.rows.filter(F.isnotnull("id"))
        affected_months = None
        if answers_table.exists():
            ids = materialize(candidates.select("id").distinct())
            affected_months = answers_table.parts_of(
                candidates.union(answers_table.read().join(ids, "id", "left_semi"))
            )
            candidates = candidates.unionByName(answers_table.stored(affected_months))
        latest_answers = materialize(get_latest_answers(candidates))
        # Write scores first so a replay after a crash still finds months that responses moved from.
        scores_table.replace(
            score_by_period(latest_answers, month.alias("month")), affected_months
        )
        answers_table.replace(latest_answers, affected_months)

    return process_available_batches(
        raw.stream("nps_responses", files_per_batch),
        warehouse,
        scores_table,
        process_batch,
    )
