import pytest

from cardsieve.llm import decontamination, queries
from cardsieve.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from cardsieve.operators.relational import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    data_folder,
    documents,
    generate_text,
    stated,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"
# Synthetic benchmark questions.
WALK_TEMPLATE = "{} walks {} {} to the market and then {} {} back along the river. How far does {} walk altogether?"
LOAN_TEMPLATE = (
    "{} lends {} a book, and {} lends {} a pen; does {} owe {} anything now?"
)
SHORT_QUESTION = "which planet lies closest to the sun today"
ITEMS = [
    (1, WALK_TEMPLATE.format("Tom", 3, "miles", 4, "miles", "Tom")),
    (2, LOAN_TEMPLATE.format("Tom", "Ann", "Ann", "Tom", "Tom", "Ann")),
    (3, SHORT_QUESTION),
    (4, "what is 2"),
    (5, None),
    (6, "1 2 3 4 5 Ann, 6, Bob, 7, Cy, 8, Di, 9, Ed, 10, Flo, 11 and so"),
    (None, generate_text(5, 30)),
]


@pytest.mark.parametrize("filter_cells", [1, 1 << 22])
def test_flags_verbatim_and_template_matches_regardless_of_filter_size(
    spark, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_CELLS", filter_cells)
    contaminated = {
        1: (f"{generate_text(1, 20_000)}\n{ITEMS[0][1]} {generate_text(2, 9)}", 1),
        2: (ITEMS[0][1].upper().replace(" ", " — "), 1),
        3: (
            WALK_TEMPLATE.format(
                "Mary Ann", "1,250.5", "km", "twenty-two", "km", "Mary Ann"
            ),
            1,
        ),
        4: (LOAN_TEMPLATE.format("Émile", "Eve", "Eve", "Émile", "Émile", "Eve"), 2),
        5: (f"quiz: {SHORT_QUESTION}?", 3),
        6: (" ".join(generate_text(5, 30).split()[9:22]), None),
    }
    clean_texts = [
        LOAN_TEMPLATE.format("Bob", "Eve", "Joe", "Sam", "Kim", "Lee"),
        "what is 2",
        "9 8 7 6 5 Al, 4, Bo, 3, Cal, 2, Dot, 1, Eli, 0, Fay, 12 and so",
        " ".join(generate_text(5, 30).split()[:12]),
        " ".join(generate_text(5, 30).split()[12:24]),
        SHORT_QUESTION.removesuffix(" today"),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *((doc_id, text) for doc_id, (text, _) in contaminated.items()),
        *enumerate(clean_texts, 100),
    ]
    flagged = collect_by_id(
        flag_contaminated(
            documents(spark, rows, 1), create_literal_df(spark, ITEM_SCHEMA, ITEMS)
        )
    )
    assert len(flagged) == len(rows)
    matched_items = {
        doc_id: row["first_item"]
        for doc_id, row in flagged.items()
        if row["contaminated"]
    }
    assert matched_items == {
        doc_id: item_id for doc_id, (_, item_id) in contaminated.items()
    }
    assert flagged[3]["verbatim_windows"] == 0 < flagged[3]["template_windows"]


def test_items_sharing_a_template_do_not_fan_out_matches(spark):
    items = create_literal_df(
        spark,
        ITEM_SCHEMA,
        [
            (n, WALK_TEMPLATE.format("Tom", n, "m", n + 1, "m", "Tom"))
            for n in range(300)
        ],
    )
    docs = documents(
        spark,
        [
            (n, WALK_TEMPLATE.format("Eve", 7000, "km", 8000, "km", "Eve"))
            for n in range(50)
        ],
    )
    assert sorted(find_leaks(docs, items).select("doc_id", "item_id").collect()) == [
        (n, 0) for n in range(50)
    ]


def test_drop_contaminated_preserves_clean_rows_and_schema(spark):
    docs = with_clashing_columns(
        documents(
            spark,
            [
                (1, SHORT_QUESTION),
                (1, "x"),
                (2, "x"),
                (2, "x"),
                (None, SHORT_QUESTION),
                (3, None),
            ],
        )
    )
    clean_df = drop_contaminated(
        docs, with_clashing_columns(create_literal_df(spark, ITEM_SCHEMA, ITEMS))
    )
    assert clean_df.dtypes == docs.dtypes
    assert [row.doc_id for row in clean_df.sort("doc_id").collect()] == [None, 2, 2, 3]


def test_handles_empty_inputs(spark):
    assert (
        flag_contaminated(
            documents(spark, []), create_literal_df(spark, ITEM_SCHEMA, ITEMS)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, SHORT_QUESTION)]),
            create_literal_df(spark, ITEM_SCHEMA, []),
        ).count()
        == 1
    )


def test_query_flags_documents_containing_benchmark_text(spark):
    verbatim_matches = stated(
        "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
        data_folder(),
    )
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, data_folder())
        .where("contaminated")
        .collect()
    }
    assert {row["doc_id"] for row in verbatim_matches} <= flagged_ids
    assert 0 < len(flagged_ids) <= 1.2 * len(verbatim_matches)
