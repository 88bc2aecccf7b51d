"""Jobs that validate, load and merge the issuer's CSV deliveries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import dimensions
from cardsieve.operators.relational import without
from cardsieve.plans.registry import job
from cardsieve.session import run_concurrently
from cardsieve.sources import feeds
from cardsieve.sources.feeds import Feed
from cardsieve.sources.inputs import Inputs
from cardsieve.storage import files, scratch
from cardsieve.storage.buckets import KeyFilter
from cardsieve.storage.warehouse import Warehouse


def load_history_folder(warehouse: Warehouse, folder: str) -> DataFrame:
    """Overwrite the catalog table ``card_transactions`` from a CSV dump folder, leaving the source files in place."""
    feed = feeds.TRANSACTIONS
    lines = feeds.read_lines(warehouse.spark.read, folder, feed)
    loaded, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.save_as_table(
            "card_transactions", feeds.parse(lines, feed).select(feed.columns)
        ),
        lambda: warehouse.quarantine(
            "history_dump", feeds.build_quarantine_rows(lines)
        ),
    )
    return loaded


def create_csv_view(
    warehouse: Warehouse, name: str, folder: str, feed: Feed
) -> DataFrame:
    """Create a typed catalog view over a folder of headerless CSV files without copying the data."""
    spark = warehouse.spark
    source_format = r"text OPTIONS (recursiveFileLookup true, lineSep '\n')"
    lines_table = warehouse.declare(
        f"{name}_lines", "line string", source_format, folder
    )
    warehouse.quarantine(
        name, feeds.build_quarantine_rows(feeds.read_lines(spark.read, folder, feed))
    )
    return spark.table(warehouse.declare_view(name, feeds.view_text(lines_table, feed)))


def merge_dimension(
    inputs: Inputs, warehouse: Warehouse, feed: Feed, lines: DataFrame
) -> DataFrame:
    """Upsert delivered lines into the card or score dimension, seeded from the input table, and return the dimension.

    Only changed rows are written. Lines that are malformed or lack a required value are quarantined. If the current
    version of the input table has already been merged, only the delivered keys are read.
    """
    table_name, read_input, merge_fn, required_columns = {
        feeds.MEMBERS: (
            "card_members",
            inputs.members,
            dimensions.merge_members,
            ["card_id"],
        ),
        feeds.SCORES: (
            "member_scores",
            inputs.scores,
            dimensions.merge_scores,
            ["member_id", "score"],
        ),
    }[feed]
    dimension = warehouse.dimension(feed)
    delivered = feeds.parse(lines, feed)

    def upsert_changes() -> None:
        metadata = {"input": inputs.fingerprint(table_name)}
        if dimension.notes == metadata:
            existing = dimension.read(KeyFilter(delivered, dimension.cluster_by))
            merged = merge_fn(existing, delivered)
        else:
            existing = dimension.read()
            merged = merge_fn(
                existing.unionByName(read_input(), allowMissingColumns=True), delivered
            )
        with scratch.scope(warehouse.spark):
            changes = scratch.materialize(without(merged, existing, existing.columns))
            if not (dimension.version and changes.isEmpty()):
                dimension.upsert(changes, notes=metadata)

    when_clauses = " ".join(
        f"WHEN {column} IS NULL THEN 'no_{column}'" for column in required_columns
    )
    invalid_rows = delivered.selectExpr(
        "*", f"CASE {when_clauses} END AS reason"
    ).where("reason IS NOT NULL")
    rejects = feeds.build_quarantine_rows(lines, invalid_rows)
    run_concurrently(
        warehouse.spark,
        upsert_changes,
        lambda: warehouse.quarantine(f"delivered_{feed.name}", rejects),
    )
    return dimension.read()


def _stage_feed_files(inputs: Inputs, warehouse: Warehouse, feed: Feed) -> str:
    """Restore a feed's archived files to a new landing folder and return its path."""
    folder = files.generate_unique_name(warehouse.path(f"landing/{feed.name}"))
    feeds.restore_files(inputs.archived_lines(feed), folder, feed)
    return folder


@job
def dump_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's header, blank, badly quoted, short, long and valid lines before loading.

    One row per feed and file. Each line is counted once, so the six counts sum to ``total_lines``. Only the
    structure of a line is validated, not its values.
    """
    inputs = Inputs(spark, data_dir)
    return reduce(
        DataFrame.union,
        (
            feeds.count_lines_by_category(inputs.archived_lines(feed), feed)
            for feed in feeds.FEEDS
        ),
    )


@job
def history_dump_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the history table with the CSV dump of historical transactions.

    One row per data line, read back from the catalog table ``card_transactions``. Duplicates and invalid timestamps
    are retained, unparseable numbers become null, and badly quoted lines are quarantined with their file name.
    """
    warehouse = Warehouse(spark, output_dir)
    return load_history_folder(
        warehouse,
        _stage_feed_files(Inputs(spark, data_dir), warehouse, feeds.TRANSACTIONS),
    )


@job
def card_members_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expose the CSV extracts of cards and cardholders as a table, preserving text values unchanged.

    One row per line of every delivery, from the catalog view ``member_extracts``. Blank lines are skipped and badly
    quoted lines are quarantined. Cards are not deduplicated.
    """
    warehouse = Warehouse(spark, output_dir)
    folder = _stage_feed_files(Inputs(spark, data_dir), warehouse, feeds.MEMBERS)
    return create_csv_view(warehouse, "member_extracts", folder, feeds.MEMBERS)


@job
def member_scores_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expose the CSV extracts of credit scores as a table, reading non-integer scores as null.

    One row per line of every delivery, from the catalog view ``score_extracts``. Blank lines are skipped and badly
    quoted lines are quarantined. Members are not deduplicated.
    """
    warehouse = Warehouse(spark, output_dir)
    folder = _stage_feed_files(Inputs(spark, data_dir), warehouse, feeds.SCORES)
    return create_csv_view(warehouse, "score_extracts", folder, feeds.SCORES)


@job
def card_members_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and changed cards from incremental extracts into the card dimension, ignoring stale rows.

    One row per card: the existing or delivered row with the latest ``last_update``. ``change`` is ``inserted``,
    ``updated`` or ``unchanged`` relative to the input table. Deliveries may be merged over any number of runs.
    """
    inputs = Inputs(spark, data_dir)
    merged = merge_dimension(
        inputs,
        Warehouse(spark, output_dir),
        feeds.MEMBERS,
        inputs.data_lines(feeds.MEMBERS),
    )
    return dimensions.classify_member_changes(merged, inputs.members())


@job
def member_scores_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert credit score updates into the score dimension, flagging members who cross the screening threshold.

    One row per member with a score, including the member's lowest score in the input table. ``crossing`` is
    ``blocked`` if the member now fails the score rule, ``cleared`` if the member now passes, and null otherwise.
    """
    inputs = Inputs(spark, data_dir)
    merged = merge_dimension(
        inputs,
        Warehouse(spark, output_dir),
        feeds.SCORES,
        inputs.data_lines(feeds.SCORES),
    )
    return dimensions.classify_score_changes(merged, inputs.scores())
