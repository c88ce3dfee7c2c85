"""Reprocess quarantined customers using reference data from the shop database."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, lit, struct, when

from millrace.functions.columns import holds
from millrace.functions.predicates import is_email
from millrace.operators.joins import lookup_join
from millrace.plans.cleaning.customers import customer_error_triage, triage_customers
from millrace.plans.rules import normalize_email
from millrace.plans.tables import RUN_DATE, SCHEMAS, current_customers, read_flat_file
from millrace.quality.triage import QUARANTINED
from millrace.session import run_concurrently
from millrace.sinks.exports import ExportError, dated_folder, read_export
from millrace.sinks.store import LoadStore
from millrace.storage import exists, resolve_output_dir, materialize

CUSTOMER_SCHEMA = SCHEMAS["customers_raw"]
QUARANTINE_SCHEMA = f"{CUSTOMER_SCHEMA}, errors string"
_ID_COLUMNS = ("line_no", "customer_id")
_REPAIRABLE_COLUMNS = ("email", "age", "phone")


def quarantine_release(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Repair quarantined customers' emails from the shop database and release rows that now pass.

    The first run loads the passed and quarantined triage outputs for the run date, running triage
    first if they are missing. Every run reprocesses the rows still in quarantine and updates the
    ``clean``, ``quarantine`` and ``audit`` tables in a single load. Returns every row that was ever
    quarantined, with an outcome of ``released`` or ``held``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    store = LoadStore(spark, dated_folder(f"{base_dir}/customer_ledger", run_date))
    all_customers = read_flat_file(spark, data_dir, "customers_raw")
    with store.new_load() as load:
        existing_clean = store.read_all("clean", CUSTOMER_SCHEMA)
        if load.number:
            passed, pending = existing_clean.limit(0), store.read_latest(
                "quarantine", QUARANTINE_SCHEMA
            )
        else:
            passed, pending = _triage_outputs(spark, data_dir, base_dir, run_date)
        reprocessed = materialize(
            _reprocess_quarantined(pending.drop("errors"), all_customers, data_dir)
        )
        is_quarantined = col("status") == QUARANTINED
        released = reprocessed.filter(~is_quarantined)
        quarantined = reprocessed.filter(is_quarantined)
        tables = {
            "clean": passed.union(released.select(passed.columns)),
            "quarantine": quarantined.select(
                "original.*", array_join("remaining", ",").alias("errors")
            ),
            "audit": released.select(
                *_ID_COLUMNS,
                struct(*[f"original.{name}" for name in _REPAIRABLE_COLUMNS]).alias(
                    "old_values"
                ),
                struct(*_REPAIRABLE_COLUMNS).alias("new_values"),
            ),
        }
        writes = [partial(load.write, name, df) for name, df in tables.items()]
        input_count, existing_count, clean_stats, quarantine_stats, _ = (
            run_concurrently(spark, all_customers.count, existing_clean.count, *writes)
        )
        if (
            output_count := existing_count
            + clean_stats["rows"]
            + quarantine_stats["rows"]
        ) != input_count:
            raise ExportError(
                f"{output_count} clean and held rows are not the file's {input_count}"
            )

    outcome = lit("released").alias("outcome")
    errors = lit("").alias("errors")
    all_released = store.read_all("audit").select(
        *_ID_COLUMNS, outcome, errors, "new_values.*"
    )
    still_quarantined = store.read_latest("quarantine", QUARANTINE_SCHEMA)
    return all_released.union(
        still_quarantined.select(
            *_ID_COLUMNS, lit("held"), "errors", *_REPAIRABLE_COLUMNS
        )
    )


def _triage_outputs(
    spark: SparkSession, data_dir: str, output_dir: str, run_date: dt.date
) -> list[DataFrame]:
    schemas = {
        dated_folder(f"{output_dir}/customer_triage/passed", run_date): CUSTOMER_SCHEMA,
        dated_folder(
            f"{output_dir}/customer_triage/quarantine", run_date
        ): QUARANTINE_SCHEMA,
    }
    if not all(exists(spark, f"{path}/_SUCCESS") for path in schemas):
        customer_error_triage(spark, data_dir, output_dir=output_dir, run_date=run_date)
    return [read_export(spark, path, "csv", schema) for path, schema in schemas.items()]


def _reprocess_quarantined(
    quarantined: DataFrame, all_customers: DataFrame, data_dir: str
) -> DataFrame:
    """Replace emails that are still invalid after normalisation, then rerun triage.

    Each input row is preserved in the ``original`` struct column.
    """
    customers = current_customers(quarantined.sparkSession, data_dir, "email")
    email_lookup = customers.select(
        "customer_id", normalize_email().alias("known")
    ).filter(is_email("known"))
    joined = lookup_join(quarantined, email_lookup, "customer_id", hot_in=all_customers)
    replacement = when(~holds(is_email(normalize_email())), col("known"))
    repaired = joined.withColumns(
        {
            "original": struct(*quarantined.columns),
            "email": coalesce(replacement, "email"),
        }
    )
    return triage_customers(repaired, all_customers).rows
