from collections import Counter
from dataclasses import replace
from statistics import variance

import pytest

from cardsieve.llm import mixing, queries
from cardsieve.llm.mixing import MixConfig
from cardsieve.operators.relational import create_literal_df
from tests.comparing import group_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    data_folder,
    documents,
    split,
    with_clashing_columns,
)

RECIPE = MixConfig(share=1.5, max_epochs=2, block_words=16, shard_blocks=20)


def compute_expected_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    capped = {}
    while True:
        remaining, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        targets = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped
                if targets[source] > 2 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped


def assert_targets_are_met(usage: list[dict]) -> None:
    rows_by_source = group_rows(usage, "source")
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        assert abs(sum(row["taken"] for row in rows_by_source[source]) - target) <= 0.5
        for row in rows_by_source[source]:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                row["size"] * (round(target) // max(sizes[source], 1))
                <= row["taken"]
                <= 2 * row["size"]
            )


def make_position_encoded_rows() -> list[tuple]:
    """Return document rows in which each word encodes its document ID and position."""
    sources = ["hot"] * 8 + ["B", "a", "a", "é", "😀", "\uffff", None, None, ""]
    rows = [
        (n, "\n".join(f"{n}:{pos}" for pos in range(n * 7 % 60)), "en", sources[n % 17])
        for n in range(200)
    ]
    return [
        *rows,
        (200, " ".join(f"200:{pos}" for pos in range(3000)), "en", "hot"),
        (201, None, None, "void"),
    ]


def build_mix(docs, config=RECIPE) -> mixing.MixPlan:
    sizes = mixing.compute_document_sizes(docs)
    return mixing.mix_sources(
        sizes, mixing.assign_weights_round_robin(sizes, (5, 2, 1)), config
    )


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(documents(spark, make_position_encoded_rows()))


@pytest.fixture(scope="module")
def mix(docs):
    return build_mix(docs)


def test_each_source_meets_its_target_word_count(spark, mix):
    assert_targets_are_met(collect_rows(mix.usage()))
    assert_targets_are_met(collect_rows(queries.source_mix(spark, data_folder())))


def test_blocks_and_documents_contain_exactly_the_sampled_words(docs, mix):
    blocks = collect_rows(mix.blocks(docs))
    mixed_df = mix.documents(docs)
    word_counts = Counter(word for block in blocks for word in block["words"])
    sampled_counts = Counter(
        {
            str(doc_id): row["taken"]
            for doc_id, row in collect_by_id(mix.usage()).items()
        }
    )
    assert (
        Counter(word.split(":")[0] for word in word_counts.elements()) == sampled_counts
        and max(word_counts.values()) == 2
    )
    assert (
        max(
            Counter(
                block["source"] for block in blocks if len(block["words"]) != 16
            ).values()
        )
        <= 2
    )
    assert sorted(block["shard"] * 20 + block["slot"] for block in blocks) == list(
        range(len(blocks))
    )

    assert mixed_df.dtypes == docs.dtypes
    rows = collect_rows(mixed_df)
    assert Counter(word for row in rows for word in split(row["text"])) == word_counts
    assert all(row["n_chars"] == len(row["text"]) for row in rows)


def test_source_counts_per_shard_have_multinomial_variance(mix):
    slots = mix.spans.select("shard", "slot", "source").distinct().collect()
    hot_counts = Counter(slot.shard for slot in slots if slot.source == "hot")
    share = hot_counts.total() / len(slots)
    assert (
        0.5
        < variance(hot_counts[shard] for shard in range(len(slots) // 20))
        / (20 * share * (1 - share))
        < 2
    )


def test_plan_depends_on_seed_but_not_row_order_or_partitioning(spark, mix):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    reordered_df = documents(session, make_position_encoded_rows()[::-1], 5)
    spans = Counter(mix.spans.collect())
    assert Counter(build_mix(reordered_df).spans.collect()) == spans
    assert (
        Counter(build_mix(reordered_df, replace(RECIPE, seed=1)).spans.collect())
        != spans
    )


def test_permute_index_is_bijective_for_any_size(spark):
    indexes = spark.range(1, 70).selectExpr(
        "id AS n", "explode(sequence(0, id - 1)) AS i"
    )
    rows = indexes.selectExpr(
        "n", "i", f"{mixing.permute_index('i', 'n', '7L')} AS image"
    ).collect()
    assert sorted((n, permuted) for n, _, permuted in rows) == sorted(
        (n, i) for n, i, _ in rows
    )
    assert sum(i == permuted for _, i, permuted in rows) < 2 * 69


def test_handles_edge_case_rows_and_unweighted_sources(spark):
    rows = [(n, text, None, "a") for n, text in enumerate(EDGE_CASE_TEXTS)] * 2
    docs = documents(
        spark,
        [*rows, (None, "x", None, "a"), (9, "x", None, "b"), (3, "p q r", None, "a")],
    )
    weights = create_literal_df(
        spark, "source string, weight double", [("a", 1.0), ("absent", 9.0)]
    )
    mix = mixing.mix_sources(
        mixing.compute_document_sizes(docs), weights, replace(RECIPE, share=5)
    )
    usage = collect_rows(mix.usage())
    assert sorted(row["doc_id"] for row in usage) == [0, 1, 2, 3, 4, 5, 9]
    assert all(
        row["taken"] == (2 * row["size"] if row["source"] == "a" else 0)
        for row in usage
    )
    assert sum(len(split(row.text)) for row in mix.documents(docs).collect()) == sum(
        row["taken"] for row in usage
    )
    assert build_mix(documents(spark, [])).usage().collect() == []


def test_physical_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(docs, mix):
    for result in (mix.usage(), mix.documents(docs), mix.blocks(docs)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not any(
            name in plan
            for name in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        )
