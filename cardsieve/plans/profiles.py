"""Jobs that build card profiles and publish them as the lookup table used for screening."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions import exprs
from cardsieve.operators import dimensions, profiles, transactions
from cardsieve.operators.profiles import PROFILE_COLUMNS
from cardsieve.plans.deliveries import merge_dimension
from cardsieve.plans.ledger import get_current_ledger, load_deliveries, load_inputs
from cardsieve.plans.registry import job
from cardsieve.policy import DEFAULT_POLICY, Policy
from cardsieve.session import run_concurrently
from cardsieve.sources import feeds
from cardsieve.sources.feeds import FeedLines
from cardsieve.sources.inputs import Inputs
from cardsieve.storage import scratch
from cardsieve.storage.ledger import Ledger
from cardsieve.storage.warehouse import Warehouse

_LIMIT_COLUMNS = ("card_id", "average", "stddev", "ucl")


def get_initial_holders(inputs: Inputs) -> DataFrame:
    return profiles.build_card_holders(inputs.members(), inputs.scores())


def get_corrected_holders(inputs: Inputs) -> DataFrame:
    """Return the cardholders after merging in all later card and score extracts."""
    members_df = dimensions.merge_members(
        inputs.members(), inputs.delivered(feeds.MEMBERS)
    )
    scores_df = dimensions.merge_scores(inputs.scores(), inputs.delivered(feeds.SCORES))
    return profiles.build_card_holders(members_df, scores_df)


def get_current_dimensions(inputs: Inputs, warehouse: Warehouse) -> list[DataFrame]:
    """Return the warehouse's card and score dimensions, falling back to the input tables before the first merge."""
    return [
        (
            table.read().select(feed.columns)
            if (table := warehouse.dimension(feed)).version
            else read_input()
        )
        for feed, read_input in (
            (feeds.MEMBERS, inputs.members),
            (feeds.SCORES, inputs.scores),
        )
    ]


def get_current_holders(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    return profiles.build_card_holders(*get_current_dimensions(inputs, warehouse))


def get_current_lookup(inputs: Inputs, output_dir: str | None = None) -> DataFrame:
    """Return the published profiles, or build them from the input tables if none have been published."""
    if (
        output_dir
        and (lookup := Warehouse(inputs.spark, output_dir).lookup()).is_published
    ):
        return lookup.profiles.read()
    return profiles.build_lookup(
        transactions.deduplicate_postings(inputs.history()), get_initial_holders(inputs)
    )


def build_lookup_provenance(
    ledger: Ledger, policy: Policy, with_verdicts: bool = True
) -> dict[str, object]:
    """Return the ledger versions and policy that a lookup is built from, so a later refresh can detect changes."""
    versions = ledger.versions | ({} if with_verdicts else {"stream": 0})
    return {**versions, "policy": repr(policy), "has_verdicts": versions["stream"] > 0}


def publish_lookup(
    inputs: Inputs, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build all card profiles from the stored ledger and dimensions, and atomically publish the unambiguous ones.

    All candidates are saved to ``card_profiles``, and excluded cards are reported in ``quarantine/ambiguous_cards``.
    """
    ledger = warehouse.ledger()
    profile_table = warehouse.lookup().profiles
    activity_df = profiles.compute_card_activity(ledger.read(), policy)
    candidates_df = profiles.build_candidate_profiles(
        activity_df, get_current_holders(inputs, warehouse)
    )
    candidates_df = warehouse.save("card_profiles", candidates_df)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.save(
            "quarantine/ambiguous_cards", profiles.get_ambiguous_card_ids(candidates_df)
        ),
        lambda: profile_table.replace(
            profiles.filter_unambiguous_profiles(candidates_df),
            notes=build_lookup_provenance(ledger, policy),
        ),
    )
    return profile_table.read()


def refresh_lookup(
    inputs: Inputs,
    warehouse: Warehouse,
    label: str = "",
    policy: Policy = DEFAULT_POLICY,
    with_verdicts: bool = True,
) -> None:
    """Incrementally update the lookup to match a full ``publish_lookup``, and save the diff to ``lookup_changes``.

    Only changed cards are written, and only cards that are new or whose ledger rows have changed are re-ranked.
    """
    ledger = warehouse.ledger()
    profile_table = warehouse.lookup().profiles
    if profile_table.has(label):
        return
    old_lookup_df = profile_table.read()
    provenance = build_lookup_provenance(ledger, policy, with_verdicts)
    old_provenance = (
        dict(profile_table.notes)
        if profile_table.notes.get("policy") == provenance["policy"]
        else {}
    )
    provenance["has_verdicts"] |= old_provenance.get("has_verdicts", True)
    if not provenance["has_verdicts"]:
        # Neither the old nor the new lookup depends on verdicts, so new verdicts cannot affect any profile.
        old_provenance["stream"] = ledger.screened.version
    changed_cards_df = ledger.cards_touched_since(old_provenance)
    with scratch.scope(warehouse.spark):
        ledger_df = ledger.read(staged=True, with_verdicts=with_verdicts)
        holders_df = scratch.materialize(get_current_holders(inputs, warehouse))
        new_lookup_df = profiles.refresh_lookup(
            old_lookup_df, ledger_df, changed_cards_df, holders_df, policy
        )
        changes_df = warehouse.save(
            "lookup_changes", profiles.compare_lookups(old_lookup_df, new_lookup_df)
        )
    profile_table.upsert(
        changes_df.where("change <> 'removed'"),
        label,
        changes_df.where("change = 'removed'"),
        provenance,
    )


def bootstrap_warehouse(
    inputs: Inputs, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Load the history and publish a lookup that covers it, skipping completed steps. Return the lookup."""
    ledger = load_inputs(inputs, warehouse)
    profile_table = warehouse.lookup().profiles
    covers_history = profile_table.notes.get("history", 0) >= ledger.history.version_of(
        ledger.history.last_label
    )
    return (
        profile_table.read()
        if covers_history
        else publish_lookup(inputs, warehouse, policy)
    )


def apply_deliveries(
    inputs: Inputs,
    warehouse: Warehouse,
    lines: FeedLines,
    label: str = "",
    policy: Policy = DEFAULT_POLICY,
    with_verdicts: bool = True,
) -> None:
    """Merge delivered transactions, cards and scores into the stored tables, then refresh the lookup from them.

    Without a label, the refresh is skipped only if no table has changed since the last refresh.
    """
    run_concurrently(
        warehouse.spark,
        lambda: load_deliveries(warehouse, lines(feeds.TRANSACTIONS)),
        lambda: merge_dimension(inputs, warehouse, feeds.MEMBERS, lines(feeds.MEMBERS)),
        lambda: merge_dimension(inputs, warehouse, feeds.SCORES, lines(feeds.SCORES)),
    )
    provenance = build_lookup_provenance(warehouse.ledger(), policy, with_verdicts)
    provenance |= {
        feed.name: warehouse.dimension(feed).version
        for feed in (feeds.MEMBERS, feeds.SCORES)
    }
    refresh_lookup(inputs, warehouse, label or str(provenance), policy, with_verdicts)


@job
def recent_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the accepted transactions used to compute each card's limit, ranked by recency.

    Ten rows per card, or more if the tenth is tied. Rows in the same second share a ``recency_rank``;
    ``recency_number`` breaks ties by descending amount.
    """
    return profiles.limit_basis(
        get_current_ledger(spark, data_dir, output_dir, archived=False)
    )


@job
def card_control_limits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild each card's upper control limit: mean plus three standard deviations of its ten latest accepted amounts.

    One row per card with an accepted transaction, saved to the catalog table ``card_control_limits``. Rows tied with
    the tenth are included. Uses the population standard deviation, which is 0 for a single amount.
    """
    limits_df = profiles.compute_card_activity(
        get_current_ledger(spark, data_dir, output_dir, archived=False)
    )
    return Warehouse(spark, output_dir).save_as_table(
        "card_control_limits", limits_df.select(*_LIMIT_COLUMNS)
    )


@job
def card_last_transaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table holding the time, postcode and amount of each card's latest accepted transaction.

    One row per card with an accepted transaction, saved to the catalog table ``card_last_transaction``. All three
    values come from the same row, even if its postcode is null.
    """
    warehouse = Warehouse(spark, output_dir)
    latest_df = profiles.get_last_transactions(
        get_current_ledger(spark, data_dir, output_dir, archived=False)
    )
    return warehouse.save_as_table("card_last_transaction", latest_df)


@job
def card_profile_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join cardholders, last transactions, limits and scores into the profile table, without deduplicating.

    Cards missing from any of the four are excluded. ``amount`` and ``limit`` are truncated to integers. The result
    is saved to the catalog table ``card_profile_rows``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    activity_df = profiles.compute_card_activity(
        get_current_ledger(spark, data_dir, output_dir, archived=False)
    )
    profiles_df = profiles.build_all_profiles(
        activity_df, *get_current_dimensions(inputs, warehouse)
    )
    return warehouse.save_as_table("card_profile_rows", profiles_df)


@job
def profile_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full batch pipeline, from history and dimensions to the published one-row-per-card lookup.

    Returns the lookup. Identical profiles are deduplicated; a card with conflicting profiles is excluded, since
    screening could not determine which one is correct.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    load_inputs(inputs, warehouse)
    return publish_lookup(inputs, warehouse)


@job
def profile_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally apply new transactions, cards and scores to the published lookup, matching a full rebuild.

    Returns the new lookup, with ``change`` set to ``added``, ``changed`` or ``unchanged`` relative to the previous
    version. Cards that no longer have a profile are deleted and reported as ``removed`` in ``lookup_changes``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    bootstrap_warehouse(inputs, warehouse)
    apply_deliveries(inputs, warehouse, inputs.data_lines)
    changes_df = warehouse.table(
        "lookup_changes", "card_id string, change string"
    ).read()
    lookup_df = warehouse.lookup().profiles.read().join(changes_df, "card_id", "left")
    return lookup_df.selectExpr(
        *PROFILE_COLUMNS, "coalesce(change, 'unchanged') AS change"
    )


@job
def lookup_text_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the lookup as a Hive-style text table, for consumers that cannot read Parquet, and read it back.

    One row per published card. The catalog name ``lookup_text`` always points to the latest export.
    """
    warehouse = Warehouse(spark, output_dir)
    lookup = warehouse.lookup()
    lookup_df = (
        lookup.read()
        if lookup.is_published
        else get_current_lookup(Inputs(spark, data_dir))
    )
    return warehouse.save_as_text("lookup_text", lookup_df)


@job
def profile_text_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export control limits, last transactions and profiles as three named text tables for external consumers.

    One row per card with a limit, read back from ``limits_text``, ``last_transactions_text`` and ``profiles_text``,
    which is built from the first two. ``profile_rows`` counts the card's profiles, and ``limit`` is taken from them.
    The text round trip is lossless, and a rebuild overwrites the tables under the same names.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    ledger_df = get_current_ledger(spark, data_dir, output_dir, archived=False)
    with scratch.scope(spark):
        recent_df = scratch.materialize(
            profiles.get_recent_transactions(ledger_df, DEFAULT_POLICY.recent).drop(
                "recency_rank"
            )
        )
        limits_df = warehouse.save_as_text(
            "limits_text",
            profiles.compute_card_activity(recent_df).select(*_LIMIT_COLUMNS),
        )
        latest_df = warehouse.save_as_text(
            "last_transactions_text", profiles.get_last_transactions(recent_df)
        )
    activity_df = limits_df.join(latest_df, "card_id")
    profiles_df = profiles.build_all_profiles(
        profiles.select_activity_columns(activity_df),
        *get_current_dimensions(inputs, warehouse),
    )
    profiles_by_card = warehouse.save_as_text("profiles_text", profiles_df).groupBy(
        "card_id"
    )
    profiles_by_card = profiles_by_card.agg(
        *exprs("count(*) AS profile_rows", "max(`limit`) AS limit")
    )
    return activity_df.join(profiles_by_card, "card_id", "left").fillna(
        0, "profile_rows"
    )
