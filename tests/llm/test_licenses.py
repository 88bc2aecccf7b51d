import re

import pytest

from cardsieve.llm import queries
from cardsieve.llm.license_templates import Template
from cardsieve.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    data_folder,
    documents,
    generate_text,
    stated,
    with_clashing_columns,
)

LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction'
)


def test_report_finds_all_license_names_found_by_brute_force(spark, tmp_path):
    texts = [row["text"] for row in stated("SELECT text FROM documents", data_folder())]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc",
        "by",
        "CC-BY cc_by cc cc by by",
        "cc by " * 5000,
        "MIT licensé",
        "émit license",
    ]
    texts += [
        "license mit",
        "gnu general x public license",
        f"{generate_text(1, 200_000)} Apache\n\nLICENSE",
    ]
    with_clashing_columns(documents(spark, enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    report = collect_by_id(queries.license_report(spark, str(tmp_path)))
    assert len(report) == len(texts)
    for doc_id, text in enumerate(texts):
        words, row = (
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)),
            report[doc_id],
        )
        matches = [
            (pos, label)
            for name, label in LICENSE_NAMES.items()
            for pos, word in enumerate(words)
            if name.startswith(word)
            and " ".join(words[pos : pos + name.count(" ") + 1]) == name
        ]
        starts = [pos for pos, _ in matches]
        labels = sorted({label for _, label in matches})
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (
            len(words),
            len(matches),
            ",".join(labels),
        )
        assert (row["first_word"], row["last_word"]) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert set(labels) <= set(row["labels"].split(","))
        assert row["score"] == 1 if matches else 0 <= row["score"] <= 1


def test_fuzzy_match_tolerates_edits_but_requires_aligned_key_phrases(spark):
    texts = {
        1: f"{generate_text(1, 10)} {MIT_GRANT}",
        2: MIT_GRANT.replace("any person", "any person or firm").replace(
            "associated", "related"
        ),
        3: MIT_GRANT.replace("without restriction", "with restriction"),
        4: MIT_GRANT.replace("to deal", generate_text(2, 30)),
        5: f"Permission is hereby granted, free of charge {generate_text(3, 20)} without restriction",
        6: " ".join(reversed(MIT_GRANT.split())),
    }
    matches = {
        doc_id: row["matches"]
        for doc_id, row in collect_by_id(
            scan_licenses(documents(spark, texts.items()))
        ).items()
    }
    assert [
        (match["label"], match["first_word"], match["score"]) for match in matches[1]
    ] == [("mit", 10, 1)]
    assert [match["label"] for match in matches[2]] == ["mit"] and 0.9 < matches[2][0][
        "score"
    ] < 1
    assert matches[3] == matches[4] == matches[5] == matches[6] == []


def test_missing_rare_word_is_penalized_more_than_missing_common_word(spark):
    rows = [
        (1, "common x free terms"),
        (2, "x rare free terms"),
        *((n, "common") for n in range(3, 40)),
    ]
    result = collect_by_id(
        scan_licenses(
            documents(spark, rows), [Template("own", "common rare {{free terms}}")]
        )
    )
    assert result[1]["matches"][0]["score"] < result[2]["matches"][0]["score"] < 1


def test_returns_one_result_per_input_row(spark):
    scanned_df = scan_licenses(
        documents(spark, [(1, "cc by"), (1, "cc by"), (None, "cc by-nc")], 1)
    )
    assert scanned_df.selectExpr("doc_id", "size(matches)").sort(
        "doc_id"
    ).collect() == [(None, 2), (1, 1), (1, 1)]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_template_without_key_phrase_raises(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licenses(documents(spark, []), [Template("own", "free terms")])
