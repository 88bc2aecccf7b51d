import random
from itertools import combinations

import pytest
import xxhash

from cardsieve.llm import popcount_join, queries, simhash
from cardsieve.operators.relational import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    data_folder,
    documents,
    generate_text,
    split,
    stated,
    with_clashing_columns,
)


def fingerprint(text: str | None) -> int:
    words = split(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)),
        2,
    )


def components_by_brute_force(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {node: {node} for node in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            fingerprints[left] ^ fingerprints[right]
        ).bit_count() <= max_distance and components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_query_matches_brute_force(spark, tmp_path):
    texts = [row["text"] for row in stated("SELECT text FROM documents", data_folder())]
    texts += [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "a b c d e",
        "É x",
        "é x",
        generate_text(1, 150_000),
    ]
    with_clashing_columns(documents(spark, enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = collect_by_id(queries.near_copies(spark, str(tmp_path)))
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    assert {n: row["fingerprint"] for n, row in result.items()} == {
        n: f"{bits:016x}" for n, bits in fingerprints.items()
    }
    assert {
        n: row["component_id"] for n, row in result.items()
    } == components_by_brute_force(fingerprints, 4)


@pytest.mark.parametrize(
    ("distance", "block_size", "links_per_task"),
    [(4, 2048, 10**6), (4, 16, 500), (2, 5, 10**6)],
)
def test_components_match_brute_force_for_chains_and_dense_cells(
    spark, monkeypatch, distance, block_size, links_per_task
):
    monkeypatch.setattr(popcount_join, "_LINKS_PER_TASK", links_per_task)
    session = spark.newSession()
    rng = random.Random(block_size)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")

    def flip_random_bits(bits: int, count: int) -> int:
        return bits ^ sum(1 << pos for pos in rng.sample(range(64), count))

    values = [
        0,
        2**64 - 1,
        0x5555555555555555,
        0xAAAAAAAAAAAAAAAA,
        center := rng.getrandbits(64),
    ]
    for _ in range(500):
        values.append(
            flip_random_bits(
                values[-1], rng.choice([distance] * 5 + [distance + 1, 30])
            )
        )
    values = list(
        {*values, *(flip_random_bits(center, rng.randrange(7)) for _ in range(400))}
    )
    fingerprints = dict(zip(rng.sample(range(-5000, 5000), len(values)), values))
    signed_rows = [
        (node, bits - (bits >> 63 << 64)) for node, bits in fingerprints.items()
    ]
    fingerprints_df = create_literal_df(
        session, "id bigint, fingerprint bigint", signed_rows
    )
    components_df = popcount_join.find_hamming_components(
        fingerprints_df, distance, block_size
    )
    expected = components_by_brute_force(fingerprints, distance)
    assert sorted(components_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("points", [10, 10**6, 10**9, 10**11])
def test_any_four_axes_are_excluded_by_some_grid_mask(points):
    masks = popcount_join.choose_grid_masks(points, 4)
    assert len(masks) <= 210
    for axes in combinations(range(32), 4):
        changed_bits = sum(3 << 2 * axis for axis in axes)
        assert any(not mask & changed_bits for mask in masks)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 2000)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (9, text.upper()),
        (7, None),
        (8, ""),
        (None, text),
    ]
    docs = with_clashing_columns(documents(spark, [*rows, (4, generate_text(2, 50))]))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [row.doc_id for row in deduplicated_df.sort("doc_id").collect()] == [
        None,
        3,
        4,
        7,
    ]


def test_handles_empty_input(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).collect() == []
