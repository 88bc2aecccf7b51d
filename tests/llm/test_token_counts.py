import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardsieve.llm import queries
from cardsieve.llm.encoders import PieceEncoder
from cardsieve.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    data_folder,
    documents,
    generate_text,
    stated,
    with_clashing_columns,
)

FRAGMENTS = [
    *"ab  \n\t.'s0é́日😀𓀀▁",
    "the",
    " the",
    "   ",
    "<s>",
    "<|endoftext|>",
    "====",
    "ing",
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole_text_counter(name: str):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer_file(name))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "name", [queries.TOKENIZER, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_token_counts_match_whole_text_counts(spark, name):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        " a",
        "a ",
        "a  b",
        "a▁ b",
        "a" * 3001,
        " " * 1501,
        "x" + "ab" * 900,
        "😀" * 30,
    ]
    texts += [generate_text(n, n) for n in range(1, 60)] + [
        f"{generate_text(1, 40)} {'=' * 333} {generate_text(2, 40)}"
    ]
    for _ in range(600):
        texts.append(
            "".join(
                rng.choices(
                    rng.sample(FRAGMENTS, rng.randint(1, 9)), k=rng.randrange(200)
                )
            )
        )
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    result = collect_by_id(count_tokens(docs, tokenizer_file(name), 51, 45))
    count_whole_text = whole_text_counter(name)
    assert {n: row["n_tokens"] for n, row in result.items()} == dict(
        enumerate(map(count_whole_text, texts))
    )
    assert all(
        result[n]["n_bytes"] == len((text or "").encode())
        for n, text in enumerate(texts)
    )
    assert sum(row["n_chunks"] > 2 for row in result.values()) > 30


def test_plain_model_fast_path_matches_tokenizer_offsets():
    fast_encoder, general_encoder = (
        PieceEncoder(Path(tokenizer_file(queries.TOKENIZER)).read_bytes())
        for _ in range(2)
    )
    general_encoder._is_plain, rng = False, random.Random(2)
    texts = ["a" + "".join(rng.choices(FRAGMENTS, k=30)) for _ in range(300)]
    assert fast_encoder._is_plain and list(fast_encoder.count(pa.array(texts))) == list(
        general_encoder.count(pa.array(texts))
    )
    for actual, expected in zip(
        map(fast_encoder.units, texts), map(general_encoder.units, texts)
    ):
        assert (list(actual.ends), list(actual.tokens)) == (
            list(expected.ends),
            list(expected.tokens),
        )


def test_widens_overlap_only_for_documents_that_fail_to_align(spark):
    texts = {1: generate_text(1, 400)[:2000], 2: "=" * 2000}
    result = collect_by_id(
        count_tokens(
            documents(spark, texts.items()), tokenizer_file(queries.TOKENIZER), 101, 20
        )
    )
    assert result[2]["n_chunks"] < result[1]["n_chunks"] == 20
    assert result[2]["n_tokens"] == whole_text_counter(queries.TOKENIZER)(texts[2])


def test_returns_one_result_per_input_row(spark):
    rows = [
        (1, generate_text(1, 99)),
        (1, generate_text(1, 99)),
        (1, generate_text(2, 70)),
        (None, "=" * 999),
        (None, "a"),
        (None, "a"),
    ]
    tokenizer_path = tokenizer_file(queries.TOKENIZER)
    count_whole_text = whole_text_counter(queries.TOKENIZER)
    result = (
        count_tokens(documents(spark, rows), tokenizer_path, 101, 20)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert Counter(result) == Counter(
        (doc_id, count_whole_text(text)) for doc_id, text in rows
    )
    assert count_tokens(documents(spark, []), tokenizer_path).collect() == []


def test_query_matches_reference_tokenizer(spark):
    result = collect_by_id(queries.token_lengths(spark, data_folder()))
    count_whole_text = whole_text_counter(queries.TOKENIZER)
    expected = {
        row["doc_id"]: count_whole_text(row["text"])
        for row in stated("FROM documents", data_folder())
    }
    assert {n: (row["n_tokens"], row["over_limit"]) for n, row in result.items()} == {
        n: (n_tokens, n_tokens > 4096) for n, n_tokens in expected.items()
    }
    assert any(row["n_chunks"] > 1 for row in result.values())
