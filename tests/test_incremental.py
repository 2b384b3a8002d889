"""Incremental enrichment processes each stored object once, even after a failed run."""

from bookingscope.operators.enrich import enrich_event_log
from bookingscope.plans.incremental import read_enriched_table, run_incremental_enrichment
from tests.fixtures import CHANNEL_MAP, GOLDEN_DOCS, SNAPSHOT_DAY, SPEND, landed_rows

LANDED_SCHEMA = "object_key string, last_modified timestamp, document string"


def _tables(spark):
    from decimal import Decimal

    cmap = spark.createDataFrame(CHANNEL_MAP, "event_type_uri string, channel string")
    spend = spark.createDataFrame(
        [(SNAPSHOT_DAY, d, c, Decimal(s)) for d, c, s in SPEND],
        "snapshot_date date, date date, channel string, spend decimal(18,2)",
    )
    return cmap, spend


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_runs_append_only_new_objects(spark, tmp_folder):
    cmap, spend = _tables(spark)
    rows = landed_rows(GOLDEN_DOCS)
    table = f"{tmp_folder}/enriched"
    run_incremental_enrichment(spark.createDataFrame(rows[:3], LANDED_SCHEMA), cmap, spend, table)
    run_incremental_enrichment(spark.createDataFrame(rows, LANDED_SCHEMA), cmap, spend, table)
    run_incremental_enrichment(spark.createDataFrame(rows, LANDED_SCHEMA), cmap, spend, table)
    expected = enrich_event_log(spark.createDataFrame(rows, LANDED_SCHEMA), cmap, spend)
    assert _sorted(read_enriched_table(spark, table)) == _sorted(expected)


def test_unrecorded_run_is_ignored_and_redone(spark, tmp_folder):
    cmap, spend = _tables(spark)
    rows = landed_rows(GOLDEN_DOCS)
    table = f"{tmp_folder}/enriched"
    run_incremental_enrichment(spark.createDataFrame(rows[:2], LANDED_SCHEMA), cmap, spend, table)
    # A run that wrote its part but stopped before recording itself in the ledger.
    enrich_event_log(spark.createDataFrame(rows, LANDED_SCHEMA), cmap, spend).write.parquet(
        f"{table}/run=rstopped"
    )
    assert read_enriched_table(spark, table).count() == 2
    run_incremental_enrichment(spark.createDataFrame(rows, LANDED_SCHEMA), cmap, spend, table)
    expected = enrich_event_log(spark.createDataFrame(rows, LANDED_SCHEMA), cmap, spend)
    assert _sorted(read_enriched_table(spark, table)) == _sorted(expected)
