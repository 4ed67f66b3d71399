"""Test encoding and decoding against SentencePiece, and backtracking BPE against a naive merge implementation."""

from __future__ import annotations

import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
)
from tickmere.llm.backtracking import PieceSplitter
from tickmere.llm.pieces import decode_ids, encode_texts, read_model
from tickmere.llm.queries import PIECE_MODEL, load_piece_model


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    )


def reference_bpe_split(text: str, scores: dict[str, float]) -> list[str]:
    pieces = list(text)
    while merges := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(pairwise(pieces))
        if a + b in scores
    ]:
        i = min(merges)[1]
        pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
    return pieces


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5),
        st.integers(0, 6),
        min_size=1,
        max_size=25,
    ),
    st.text("aabbc", min_size=1, max_size=40),
)
def test_backtracking_matches_reference_bpe_with_ties_and_unreachable_pieces(
    scores, text
):
    starts = np.flatnonzero(
        PieceSplitter(scores).split(np.array([ord(char) for char in text]))
    )
    assert [
        text[start:stop] for start, stop in pairwise([*starts, None])
    ] == reference_bpe_split(text, scores)


def test_encoding_matches_sentencepiece(spark, library):
    rng, model = random.Random(2), load_piece_model()
    fragments = [
        *model.pieces[259:],
        *[" ", "  ", "\n", "\r", "▁", "\U0001f9ff", "<s>", "<0x41>"] * 2000,
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)
    ]
    texts += [
        " " * n_spaces + suffix
        for n_spaces in range(70)
        for suffix in ("", "the", "\n")
    ]
    texts += ["a" * 50_000, " " * 20_000, random_text(rng, 300_000)]
    actual = sorted_rows(
        encode_texts(table(spark, enumerate(texts)), model, decode=True)
    )
    for (doc_id, ids, decoded), text in zip(actual, texts, strict=True):
        assert ids == library.encode(text or "", add_eos=True), doc_id
        assert decoded == library.decode(ids) == (text or "").replace("▁", " ")


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(3)
    candidate_ids = [
        0,
        1,
        2,
        35,
        259,
        264,
        28705,
        28708,
        *[3 + byte for byte in "é€▁".encode()],
    ]
    id_lists = [rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(3000)]
    actual = sorted_rows(
        decode_ids(
            table(spark, enumerate(id_lists), "doc_id long, ids array<int>"),
            load_piece_model(),
        )
    )
    assert [text for _, text in actual] == [
        library.decode(ids) if ids else "" for ids in id_lists
    ]


def test_handles_edge_case_rows(spark):
    model = load_piece_model()
    docs = with_conflicting_columns(
        table(spark, [(None, "a"), (1, None), (1, None)]), "ids decoded"
    )
    assert sorted_rows(encode_texts(docs, model, end=False)) == [
        (None, [264]),
        (1, []),
        (1, []),
    ]
    ids_df = table(
        spark, [(1, None), (2, [264, None, 99_999])], "doc_id long, ids array<int>"
    )
    assert sorted_rows(decode_ids(ids_df, model)) == [(1, ""), (2, "a ⁇  ⁇ ")]
    assert encode_texts(table(spark, []), model).collect() == []


def test_rejects_model_that_normalises_text(library, tmp_path):
    model = ModelProto.FromString(library.serialized_model_proto())
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "changed.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="leave texts unchanged"):
        read_model(tmp_path / "changed.model")
