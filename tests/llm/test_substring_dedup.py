import random

import pytest

from cardsieve.llm import queries, statements
from cardsieve.llm.substring_dedup import remove_duplicate_passages
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    data_folder,
    documents,
    generate_text,
    split,
    stated,
    with_clashing_columns,
)


def removed_by_brute_force(texts: dict, window: int) -> dict[int, set[int]]:
    seen = set()
    removed = {doc_id: set() for doc_id in texts}
    for doc_id in sorted(texts):
        words = split(texts[doc_id])
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed[doc_id].update(range(start, start + window))
            seen.add(passage)
    return removed


@pytest.mark.parametrize("window", [1, 3, 20, 50])
def test_removes_exactly_the_duplicate_windows(spark, window):
    rng = random.Random(window)
    base_words = generate_text(0, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 300,
        "a b " * 200,
        "a " * 19,
        generate_text(7, 30_000, 2),
        generate_text(8, 3000, 3),
        "\n\t".join(base_words),
    ]
    for seed in range(60):
        start = rng.randrange(300)
        length = rng.choice([window - 1, window, window + 1, 100])
        passage = " ".join(base_words[start : start + length])
        texts.append(
            f"{generate_text(seed + 10, seed % 30)} {passage}  {generate_text(-seed, seed % 7)}"
        )
    texts += [generate_text(99, 200)] * 30
    texts = dict(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))

    result = collect_by_id(
        remove_duplicate_passages(
            with_clashing_columns(documents(spark, texts.items())), window
        )
    )
    assert result.keys() == texts.keys()
    for doc_id, removed in removed_by_brute_force(texts, window).items():
        words, row = split(texts[doc_id]), result[doc_id]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert row["kept_text"] == " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        assert [
            span["first_word"] + offset
            for span in row["removed"]
            for offset in range(span["n_words"])
        ] == sorted(removed)


def test_deduplicates_by_id_and_drops_null_ids(spark):
    rows = [(1, "b c d"), (1, "b c d"), (1, "a"), (None, "b c d"), (2, "x b c d")]
    result = remove_duplicate_passages(documents(spark, rows), 3).select(
        "doc_id", "kept_text"
    )
    assert sorted(result.collect()) == [(1, "b c d"), (2, "x")]


def test_handles_empty_input(spark):
    assert remove_duplicate_passages(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark):
    folder = data_folder()
    assert_same_rows(
        queries.repeated_passages(spark, folder),
        stated(statements.REPEATED_PASSAGES, folder),
    )
