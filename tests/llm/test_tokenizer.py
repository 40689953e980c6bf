"""Check token IDs and decoded text against the SentencePiece library."""

from __future__ import annotations

import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    collect_and_check_passthrough,
    generate_text,
    table,
    with_conflicting_columns,
)
from wavetally.errors import SourceError
from wavetally.llm.queries import TOKENIZER_FILE
from wavetally.llm.tokenizer import PieceModel, decode_ids, encode_text
from wavetally.llm.tokenizer.model import BYTE, NORMAL, UNKNOWN
from wavetally.llm.tokenizer.prefix_table import PrefixTableEncoder


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


@pytest.fixture(scope="module")
def model(path):
    return PieceModel.load(path)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=str(path))


def make_piece_model(scores):
    byte_pieces = [f"<0x{byte:02X}>" for byte in range(256)]
    piece_types = (*[NORMAL] * len(scores), *[BYTE] * 256, UNKNOWN)
    return PieceModel(
        (*scores, *byte_pieces, "<unk>"), (*scores.values(), *[0.0] * 257), piece_types
    )


def test_encoding_and_decoding_match_sentencepiece(spark, model, library):
    rng = random.Random(1)
    pieces = list(model.ids_of(NORMAL))
    texts = [
        *(
            None,
            "",
            "",
            "a▁b ▁ c",
            "<s> </s> <unk> <0x41>",
            "\0\t\r\n\r\r });\r",
            "e\u0301 🦩 \ufffd 漢字𠀀",
        ),
        *(" " * count + "x" * (count % 2) for count in range(1, 70)),
        *("a" * 5_001, "=-" * 999, generate_text(1, 50_000)),
        *("".join(rng.choices(pieces, k=30)) for _ in range(3_000)),
        *("".join(rng.choices("  eaitn.-", k=60)) for _ in range(1_000)),
    ]
    encoded_df = with_conflicting_columns(table(spark, enumerate(texts))).withColumn(
        "ids", encode_text(F.col("text"), model)
    )
    rows = collect_and_check_passthrough(
        encoded_df.withColumn("decoded", decode_ids(F.col("ids"), model))
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert row["ids"] == library.encode(row["text"] or "")
        assert (
            row["decoded"]
            == library.decode(row["ids"])
            == (row["text"] or "").replace("▁", " ")
        )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(2)
    edge_case_ids = [
        0,
        1,
        2,
        *map(
            library.piece_to_id,
            ["▁", "▁▁", "▁the", "in", "<0x20>", "<0xC3>", "<0xA9>", "<0xE2>"],
        ),
    ]
    sequences = [rng.choices(edge_case_ids, k=rng.randrange(7)) for _ in range(3_000)]
    expected = [*map(library.decode, sequences), "", library.decode([0, 0, 0])]
    df = table(
        spark,
        zip([*sequences, None, [-1, None, 32_000]], expected),
        "ids array<int>, expected string",
    )
    assert (
        df.withColumn("text", decode_ids(F.col("ids"), model))
        .where("NOT text <=> expected")
        .take(3)
        == []
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.sampled_from([-1.0, -2.0, -3.0, -4.0])
    ),
    st.lists(st.text("ab", max_size=30), min_size=12, max_size=20),
)
def test_prefix_table_matches_naive_bpe_with_tied_or_unordered_scores(scores, words):
    model = make_piece_model({"a": -9.0, "b": -9.0, **scores})
    content = np.frombuffer("".join(words).encode(), np.uint8)
    ids, offsets = PrefixTableEncoder(model).encode(
        content, np.cumsum([0, *map(len, words)])
    )
    for word, (start, stop) in zip(words, pairwise(offsets), strict=True):
        symbols = list(word)
        while merges := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            i = min(merges)[1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        assert [model.texts[token_id] for token_id in ids[start:stop]] == symbols


def test_pieces_may_span_words(spark):
    model = make_piece_model({"a": -9.0, " ": -9.0, "a ": -1.0, "a a": -2.0})
    assert table(spark, [(1, "a a")]).select(encode_text(F.col("text"), model)).first()[
        0
    ] == [1, 3]


def test_unsupported_model_raises_source_error(tmp_path):
    (tmp_path / "empty.model").write_bytes(b"")
    with pytest.raises(SourceError, match="is not of type BPE"):
        PieceModel.load(tmp_path / "empty.model")
