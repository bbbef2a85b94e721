"""Jobs over a folder of input tables: ``job(spark, base_dir) -> DataFrame``.

Each job reads ``source_panel``, ``feed_landing``, ``feed_manifest`` and
``rule_book`` from ``base_dir`` (one ``<name>.parquet`` each) and returns its
result lazily, except where it must store tables first. Jobs that store write
below the shared folder named by ``spark.checkpoint.dir``, or below ``root`` where
the caller names one: an earlier call's tables are then read, replaced or gone on with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.operators import (
    checks,
    classify,
    compare,
    delivery,
    dependencies,
    history,
    inject,
    listings,
    misspelt,
    model,
    profile,
    reconcile,
    references,
    rule_changes,
    segments,
    transfer,
    volume,
)
from feedgate.operators.lookup import stored
from feedgate.operators.rules import apply_rules, classify_with_rules, rules_from_rule_book
from feedgate.plans import corrections, discovery, load, route, run, running, settle
from feedgate.plans.warehouse import Warehouse
from feedgate.schema import CLASSIFIED_SCHEMA, DAILY_OPERATIONS_SCHEMA, FEED_COLUMNS, NUMERIC_COLUMNS, PRODUCTS_SCHEMA, STORES_SCHEMA
from feedgate.session import new_version_id, shared_dir, work_dir
from feedgate.sources import csv, incremental, tables
from feedgate.sources.staging import stage_fields, staged_feed
from feedgate.streaming import classify_stream, windows


# The fields that the five rules read.
CLASSIFIED_FIELDS = ("date", "store_id", "product_id", "inventory_level")


def source(spark: SparkSession, base_dir: str) -> DataFrame:
    """The source panel with its explicit schema."""
    return tables.source_panel(spark, base_dir)


def feed_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged feed without row positions: enough for every count."""
    return stage_fields(tables.feed_landing(spark, base_dir))


def numbered_feed(spark: SparkSession, base_dir: str, columns: Sequence[str]) -> DataFrame:
    """The staged feed with source_row_id and the fields named, for jobs that read it once."""
    return staged_feed(tables.feed_landing(spark, base_dir), columns=columns)


def feed_with_ids(spark: SparkSession, base_dir: str, columns: Sequence[str] = CLASSIFIED_FIELDS) -> DataFrame:
    """The same, stored for jobs that read it several times (needs the shared checkpoint folder)."""
    return stored(numbered_feed(spark, base_dir, columns), "numbered_feed")


def dimensions(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stores and products dimensions of the source."""
    src = source(spark, base_dir)
    return model.dim_stores(src), model.dim_products(src)


def rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key counters of the staged feed that the count reports are computed from."""
    stores, products = dimensions(spark, base_dir)
    return reconcile.key_rollup(feed_fields(spark, base_dir), classify.references(stores, products))


def flagged_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows (no positions) with the five flags, status and reason."""
    stores, products = dimensions(spark, base_dir)
    return classify.classify(feed_fields(spark, base_dir), stores, products)


# Reconciliation and classification -------------------------------------------------


def reconciliation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Received, accepted, quarantined, rejected and unaccounted feed rows."""
    return reconcile.reconciliation_report(rollup(spark, base_dir))


def reconciliation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Received, affected and clean rows beside the rows each rule hits."""
    return reconcile.reconciliation_summary(rollup(spark, base_dir))


def exception_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows hit by each of the five rules, in priority order, zeros kept."""
    return reconcile.exception_summary(rollup(spark, base_dir))


def classification_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per validation status that occurs, most severe first."""
    return reconcile.classification_summary(rollup(spark, base_dir))


def feed_validation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of feed-level checks: volume, missing ids, rule hits, excess duplicates, target volume."""
    return reconcile.feed_validation_counts(rollup(spark, base_dir), source(spark, base_dir))


def feed_vs_target_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed volume against the clean target's, signed."""
    return reconcile.feed_vs_target_volume(feed_fields(spark, base_dir), source(spark, base_dir))


def classify_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged row with its five flags, status and primary reason."""
    stores, products = dimensions(spark, base_dir)
    return classify.classify_feed(feed_with_ids(spark, base_dir), stores, products)


def classified_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged row with flags, status and reason, most severe first."""
    stores, products = dimensions(spark, base_dir)
    return classify.classified_feed(classify.classify(feed_with_ids(spark, base_dir), stores, products))


def failing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows failing at least one rule with their flags and failure count, worst first."""
    stores, products = dimensions(spark, base_dir)
    return classify.failing_rows(classify.classify(feed_with_ids(spark, base_dir), stores, products))


def exception_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined and rejected rows with file and line, for the sender to fix."""
    stores, products = dimensions(spark, base_dir)
    return classify.exception_report(classify.classify(feed_with_ids(spark, base_dir), stores, products))


def flag_pattern_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per combination of the five flags that occurs."""
    return reconcile.flag_pattern_counts(flagged_rows(spark, base_dir))


def exceptions_by_store_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exception rows per staged store id and primary reason."""
    return reconcile.exceptions_by_store_reason(flagged_rows(spark, base_dir))


def feed_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated business keys of the feed with their sizes, largest first."""
    return reconcile.feed_duplicate_keys(feed_fields(spark, base_dir))


# Target model and its checks ---------------------------------------------------------


def dim_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stores dimension: each store id of the source once."""
    return model.dim_stores(source(spark, base_dir))


def dim_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The products dimension: each product id of the source once."""
    return model.dim_products(source(spark, base_dir))


def fact_daily_operations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily_operations fact: source columns, a real date, int counts."""
    return model.fact_daily_operations(source(spark, base_dir))


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking each NOT NULL, primary-key and foreign-key constraint of the target."""
    src = source(spark, base_dir)
    return model.constraint_violations(model.fact_daily_operations(src), model.dim_stores(src), model.dim_products(src))


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of stores, products, daily_operations and the staged feed."""
    src = source(spark, base_dir)
    return checks.table_row_counts(
        {
            "stores": model.dim_stores(src),
            "products": model.dim_products(src),
            "daily_operations": model.fact_daily_operations(src),
            "customer_feed_raw": feed_fields(spark, base_dir),
        }
    )


def target_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business keys held by two or more fact rows."""
    return checks.target_duplicate_keys(fact_daily_operations(spark, base_dir))


def target_unknown_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows whose store is missing from the stores dimension."""
    src = source(spark, base_dir)
    return checks.target_unknown_stores(model.fact_daily_operations(src), model.dim_stores(src))


def target_unknown_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows whose product is missing from the products dimension."""
    src = source(spark, base_dir)
    return checks.target_unknown_products(model.fact_daily_operations(src), model.dim_products(src))


def records_per_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows per date, in date order."""
    return checks.records_per_date(fact_daily_operations(spark, base_dir))


def fact_quality_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of suspicious fact values: negative forecasts, zero sales or inventory, overselling, negatives."""
    return checks.fact_quality_checks(fact_daily_operations(spark, base_dir))


def negative_forecast_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative forecasts per category, largest first."""
    return checks.negative_forecast_by_category(fact_daily_operations(spark, base_dir))




# Profiles ------------------------------------------------------------------------------


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five source rows in key order."""
    return profile.preview_rows(source(spark, base_dir), 5)


def profile_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of the source."""
    return profile.profile_shape(source(spark, base_dir))


def profile_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct stores, products and dates of the source."""
    return profile.profile_cardinality(source(spark, base_dir))


def profile_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest and largest date text of the source."""
    return profile.profile_date_range(source(spark, base_dir))


def profile_duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows repeating an earlier business key, in the source and in the staged feed."""
    return profile.profile_duplicate_count(
        {"source_panel": source(spark, base_dir), "feed_landing": feed_fields(spark, base_dir)}
    )


def profile_group_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of the number of source rows per date."""
    return profile.profile_group_sizes(source(spark, base_dir), "date")


def profile_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per source column (NULL, or NaN in floating-point columns)."""
    return profile.profile_null_counts(source(spark, base_dir))


def profile_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type of each staged feed column inferred from its text."""
    return profile.profile_column_types(feed_fields(spark, base_dir))


def profile_numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, spread, interpolated quartiles and extremes of each numeric source column."""
    return profile.profile_numeric_summary(source(spark, base_dir))


def approx_numeric_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles of each numeric source column from fixed-size sketches."""
    return profile.approx_numeric_quantiles(source(spark, base_dir))


def approx_profile_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct ids, dates and business keys of the source and the feed."""
    return profile.approx_profile_cardinality(
        {"source_panel": source(spark, base_dir), "feed_landing": feed_fields(spark, base_dir)}
    )


def negative_forecast_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source rows whose demand forecast is below zero."""
    return profile.negative_forecast_rows(source(spark, base_dir))


def negative_forecast_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How negative-forecast rows spread over stores, products and categories."""
    return profile.negative_forecast_value_counts(source(spark, base_dir))


def feed_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing fields per feed column after reading missing tokens as NULL."""
    return profile.feed_null_counts(feed_fields(spark, base_dir))


def feed_numeric_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric feed fields holding text that is not a number, per column."""
    return profile.feed_numeric_parse_failures(feed_fields(spark, base_dir))


# Deliveries -------------------------------------------------------------------------------


def file_receipt_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared against landed lines per delivered file, with a receipt status."""
    return delivery.file_receipt_reconciliation(tables.feed_manifest(spark, base_dir), feed_fields(spark, base_dir))


def file_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows received, accepted, quarantined and rejected per delivered file."""
    return delivery.file_status_counts(flagged_rows(spark, base_dir))


def sender_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files and rows landed per delivery channel, with their outcomes."""
    return delivery.sender_scorecard(flagged_rows(spark, base_dir), tables.feed_manifest(spark, base_dir))


def late_arrivals_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, late rows (over two days) and longest delay per business date."""
    return delivery.late_arrivals_by_date(feed_fields(spark, base_dir), late_days=2)


def duplicate_group_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per repeated business key: plain copies or conflicting versions."""
    return delivery.duplicate_group_conflicts(feed_fields(spark, base_dir))


def feed_vs_target_volume_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows against target rows for every date text."""
    return delivery.feed_vs_target_volume_by_date(feed_fields(spark, base_dir), source(spark, base_dir))


def feed_target_key_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business keys found only in the target or only in the feed."""
    return delivery.feed_target_key_diff(feed_fields(spark, base_dir), source(spark, base_dir))


def resent_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered files whose every line repeats an earlier file."""
    return delivery.resent_files(feed_fields(spark, base_dir))


def sender_late_files(spark: SparkSession, base_dir: str, late_days: int = 2) -> DataFrame:
    """Per sender, the files that landed over ``late_days`` after their newest business date."""
    return delivery.sender_late_files(feed_fields(spark, base_dir), tables.feed_manifest(spark, base_dir), late_days)


# The feed against the source -----------------------------------------------------------------


def feed_value_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column, the share of feed values outside what the source holds."""
    return compare.feed_value_drift(feed_fields(spark, base_dir), source(spark, base_dir))


def feed_target_value_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field that differs between a feed row and the target row of the same key."""
    return compare.feed_target_value_diff(numbered_feed(spark, base_dir, FEED_COLUMNS), source(spark, base_dir))


def accepted_feed_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing days in each store and product's accepted history."""
    return compare.accepted_feed_gaps(flagged_rows(spark, base_dir))


def unmatched_feed_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store and product ids of the feed that the target lacks."""
    return compare.unmatched_feed_ids(feed_fields(spark, base_dir), *dimensions(spark, base_dir))


# Rule book -------------------------------------------------------------------------------


def _rule_book_inputs(spark: SparkSession, base_dir: str):
    stores, products = dimensions(spark, base_dir)
    rules = rules_from_rule_book(tables.rule_book(spark, base_dir))
    return rules, classify.references(stores, products)


def classify_with_rule_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify staged rows with the enabled rules of the rule book."""
    rules, refs = _rule_book_inputs(spark, base_dir)
    fields = [c for c in FEED_COLUMNS if any(c in rule.columns for rule in rules)]
    return classify_with_rules(feed_with_ids(spark, base_dir, fields), rules, refs)


def rule_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows failing each enabled rule of the rule book, zeros kept."""
    rules, refs = _rule_book_inputs(spark, base_dir)
    return reconcile.rule_hit_counts(apply_rules(feed_fields(spark, base_dir), rules, refs), rules)


def rule_change_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many rows would change status if a rule of the rule book were switched on or off."""
    enabled, refs = _rule_book_inputs(spark, base_dir)
    switched = tables.rule_book(spark, base_dir).withColumn("enabled", ~F.col("enabled"))
    disabled = rules_from_rule_book(switched)
    return rule_changes.rule_change_preview(feed_fields(spark, base_dir), enabled, disabled, refs)


# Stored tables -------------------------------------------------------------------------


def _warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(root.rstrip("/")) if root else Warehouse.default(spark)


def stage_feed(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stage the landed feed into the warehouse's customer_feed_raw and read it back."""
    return load.stage_feed(tables.feed_landing(spark, base_dir), _warehouse(spark, root))


def load_database(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load stores, products and daily_operations, stage the feed, and count what was stored."""
    return load.load_database(source(spark, base_dir), tables.feed_landing(spark, base_dir), _warehouse(spark, root))


def persist_classified_outputs(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stage, classify and route the feed; return the stored classified table."""
    warehouse = _warehouse(spark, root)
    staged = load.stage_feed(tables.feed_landing(spark, base_dir), warehouse)
    stores, products = dimensions(spark, base_dir)
    return route.persist_classified_outputs(staged, stores, products, warehouse)


def _stored_outputs(spark: SparkSession, base_dir: str, root: str | None) -> Warehouse:
    """The warehouse at ``root`` as it stands; without one, the feed is routed into a new one first."""
    if root:
        return _warehouse(spark, root)
    root = work_dir(spark, "routed_outputs")
    persist_classified_outputs(spark, base_dir, root)
    return Warehouse(root)


def persisted_output_audit(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Reconcile the stored tables with what was received."""
    return route.persisted_output_audit(spark, _stored_outputs(spark, base_dir, root))


def persisted_classified_counts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stored rows per status, read back from the classified table."""
    warehouse = _stored_outputs(spark, base_dir, root)
    return route.persisted_classified_counts(warehouse.read(spark, "classified_customer_feed", CLASSIFIED_SCHEMA))


def exceptions_by_disposition(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stored exception rows per status, read back from the exceptions table."""
    warehouse = _stored_outputs(spark, base_dir, root)
    return route.exceptions_by_disposition(warehouse.read(spark, "customer_feed_exceptions", CLASSIFIED_SCHEMA))


def persisted_accepted_count(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Rows of the accepted table as stored."""
    warehouse = _stored_outputs(spark, base_dir, root)
    return route.persisted_accepted_count(warehouse.read(spark, "accepted_customer_feed", CLASSIFIED_SCHEMA))


def persisted_exception_count(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Rows of the exceptions table as stored."""
    warehouse = _stored_outputs(spark, base_dir, root)
    return route.persisted_exception_count(warehouse.read(spark, "customer_feed_exceptions", CLASSIFIED_SCHEMA))


def withdraw_resent_files(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Route the feed, then take resent files out and judge the other rows without them."""
    landing = tables.feed_landing(spark, base_dir)
    return corrections.withdraw_resent_files(landing, *dimensions(spark, base_dir), _warehouse(spark, root))


def resolve_duplicate_keys(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Withdraw resent files, then keep the latest version of each record."""
    withdraw_resent_files(spark, base_dir, root)
    return corrections.resolve_duplicate_keys(spark, _warehouse(spark, root))


def corrected_feed_audit(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Account for every received row after both corrections; without a ``root``, they are made in a new one first."""
    if not root:
        root = work_dir(spark, "corrected_feed")
        resolve_duplicate_keys(spark, base_dir, root)
    return corrections.corrected_feed_audit(spark, _warehouse(spark, root))


def settle_feed(spark: SparkSession, base_dir: str, run_id: str | None = None, root: str | None = None) -> DataFrame:
    """Take the feed from landing to the target in one run; a stopped run goes on under the same ``run_id``."""
    landing, run_id = tables.feed_landing(spark, base_dir), run_id or new_version_id()
    return settle.settle_feed(landing, source(spark, base_dir), run_id, _warehouse(spark, root))


def running_reconciliation(spark: SparkSession, base_dir: str, root: str | None = None, runs: int = 3) -> DataFrame:
    """Totals by status after each file that is added or withdrawn, brought up to date in several runs.

    With a ``root`` that an earlier call used, changes that it applied aren't applied again.
    """
    warehouse = Warehouse(root or work_dir(spark, "running_reconciliation"))
    staged = feed_fields(spark, base_dir)
    if warehouse.latest_path(spark, "running_file_counts") is None:
        running.store_file_counts(staged, classify.references(*dimensions(spark, base_dir)), warehouse)
    changes = running.file_changes(staged)
    last = changes.count()
    for part in range(1, runs + 1):
        running.apply_changes(spark, warehouse, changes.where(F.col("change_no") <= -(-last * part // runs)))
    return running.running_totals(spark, warehouse)


def validation_run(spark: SparkSession, base_dir: str, run_id: str | None = None, root: str | None = None) -> DataFrame:
    """One complete validation run, returning its audit row; a run that stopped goes on under its id."""
    return run.validation_run(
        tables.feed_landing(spark, base_dir),
        source(spark, base_dir),
        run_id or f"run-{new_version_id()}",
        root or f"{shared_dir(spark)}/feedgate/validation_runs",
    )


def incremental_stage_files(spark: SparkSession, base_dir: str, root: str | None = None, runs: int = 3) -> DataFrame:
    """Stage the landed files over several runs, a slice of files per run; ``root`` may hold earlier ones."""
    landing = tables.feed_landing(spark, base_dir)
    files = landing.select("feed_file").distinct().count()
    per_run = max(1, -(-files // runs))
    return incremental.incremental_stage_files(landing, root or work_dir(spark, "incremental_staging"), per_run)


def make_defective_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """A test feed: the source with known defects seeded, also written as CSV."""
    feed = inject.make_defective_feed(source(spark, base_dir))
    csv.write_csv(feed.orderBy("source_row_id").drop("source_row_id"), f"{work_dir(spark, 'defective_feed')}/csv")
    return feed


def source_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """One long-format discovery report of the source."""
    return discovery.source_discovery(source(spark, base_dir))


def source_to_target_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the target into a fresh warehouse, then check the stored tables against the source."""
    warehouse = Warehouse(work_dir(spark, "source_to_target"))
    src = source(spark, base_dir)
    load.load_database(src, tables.feed_landing(spark, base_dir), warehouse)
    return discovery.source_to_target_validation(
        src,
        warehouse.read(spark, "daily_operations", DAILY_OPERATIONS_SCHEMA),
        warehouse.read(spark, "stores", STORES_SCHEMA),
        warehouse.read(spark, "products", PRODUCTS_SCHEMA),
    )


def source_grain_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The smallest sets of descriptive columns that identify a source row."""
    return dependencies.grain_candidates(source(spark, base_dir))


def source_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which descriptive source columns determine others, but for one row in a hundred."""
    return dependencies.dependencies(source(spark, base_dir))


# Where problems come from -----------------------------------------------------------------


def exception_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Senders, stores, categories and months, and their combinations, in which exceptions pile up."""
    cells = segments.exception_cells(flagged_rows(spark, base_dir), tables.feed_manifest(spark, base_dir))
    return segments.exception_causes(cells)


def feed_outside_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows dated outside the periods in which their store lists the product."""
    staged = numbered_feed(spark, base_dir, ("date", "store_id", "product_id"))
    return listings.feed_outside_listing(staged, tables.product_listings(spark, base_dir))


def misspelt_feed_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known ids one or two typing errors away from each id that the target lacks."""
    stores, products = dimensions(spark, base_dir)
    return misspelt.misspelt_ids(feed_fields(spark, base_dir), {"store_id": stores, "product_id": products})


def store_volume_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates on which a store's daily volume moves to another level and stays there."""
    return volume.volume_breaks(volume.daily_volume(feed_fields(spark, base_dir)))


def column_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text columns whose values come from another column, across all delivered tables.

    The feed's numbers are text too, but coincide by chance; they are left out.
    """
    return references.column_references(
        {
            "source_panel": source(spark, base_dir),
            "feed_landing": feed_fields(spark, base_dir).drop(*NUMERIC_COLUMNS),
            "feed_manifest": tables.feed_manifest(spark, base_dir),
            "feed_control": tables.feed_control(spark, base_dir),
            "product_listings": tables.product_listings(spark, base_dir),
        }
    )


def file_transfer_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files cut short or altered in transfer, apart from those with a wrong row count, and what to send again."""
    landing = tables.feed_landing(spark, base_dir)
    return transfer.file_transfer_check(tables.feed_control(spark, base_dir), landing, tables.feed_manifest(spark, base_dir))


def feed_record_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered version of each business record, with the time it was in force."""
    return history.record_history(feed_fields(spark, base_dir))


# Streaming -------------------------------------------------------------------------------


def _stream_in_runs(spark: SparkSession, base_dir: str, start_stream, root: str | None, runs: int = 4) -> str:
    """Stage the landed files in ``runs`` slices; after each slice, process what arrived.

    With a ``root`` that an earlier call used, the stream goes on where that one
    ended. Returns the output folder of the stream.
    """
    landing = tables.feed_landing(spark, base_dir)
    stores, products = dimensions(spark, base_dir)
    root = root or work_dir(spark, "streaming")
    files = landing.select("feed_file").distinct().count()
    per_run = max(1, -(-files // runs))
    staged = 1 if incremental.increments(spark, f"{root}/staged") else incremental.stage_new_files(landing, f"{root}/staged", per_run)
    while staged > 0:
        query = start_stream(spark, f"{root}/staged/data/*", stores, products, f"{root}/out", f"{root}/checkpoint")
        query.awaitTermination()
        staged = incremental.stage_new_files(landing, f"{root}/staged", per_run)
    return f"{root}/out"


def stream_classify_feed(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Classify the feed as it is staged, file slice by file slice; return the current classification."""
    out = _stream_in_runs(spark, base_dir, classify_stream.start_classification, root)
    return classify_stream.current_classification(spark, out)


def stream_reconciliation(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Running received / accepted / quarantined / rejected totals of the streaming classification."""
    out = _stream_in_runs(spark, base_dir, classify_stream.start_classification, root)
    return classify_stream.current_totals(spark, out)


def windowed_feed_volume(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Feed rows and row-level exceptions per business date, late rows beyond 7 days dropped."""
    out = _stream_in_runs(spark, base_dir, windows.start_windowed_volume, root)
    return windows.current_windows(spark, out)
