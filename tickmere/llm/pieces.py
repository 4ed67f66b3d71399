"""Encode and decode SentencePiece token ids, matching the output of the SentencePiece library.

The library is only used to parse the model file. The vocabulary is serialised with the tasks, which need no
shuffle and tokenise each distinct word once per batch using :mod:`tickmere.llm.backtracking`.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tickmere.llm.backtracking import SEPARATOR, PieceSplitter
from tickmere.llm.batches import (
    Batches,
    map_batches,
    segment_ids,
    pack,
    slice_text_batches,
    unpack,
)

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_NORMAL = ModelProto.SentencePiece.NORMAL
_UNKNOWN = ModelProto.SentencePiece.UNKNOWN
_CONTROL = ModelProto.SentencePiece.CONTROL
_BYTE = ModelProto.SentencePiece.BYTE
_INSIDE, _AS_BYTES = -1, -2
_SLICE_BYTES = 4 * 2**20


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece BPE vocabulary, with the model file's whitespace marker replaced by a plain space."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    end_id: int
    leading_blank: bool
    unknown_text: str

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to its byte-fallback token id."""
        return {
            int(piece[3:5], 16): i
            for i, piece in enumerate(self.pieces)
            if self.kinds[i] == _BYTE
        }


def read_model(path: str | Path) -> PieceModel:
    """Read a model file, raising ValueError if its tokenisation cannot be reproduced exactly."""
    model = ModelProto.FromString(Path(path).read_bytes())
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    pieces = tuple(entry.piece.replace(_SPACE_MARKER, " ") for entry in model.pieces)
    piece_types = tuple(entry.type for entry in model.pieces)
    requirements = {
        "merge pairs": trainer.model_type == TrainerSpec.BPE,
        "fall back to bytes": trainer.byte_fallback,
        "have an end id and a blank": trainer.eos_id >= 0 and " " in pieces,
        "leave texts unchanged": not (
            normaliser.precompiled_charsmap or normaliser.remove_extra_whitespaces
        ),
        "have no reserved pieces": set(piece_types)
        <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
        "keep words apart": not any(" " in piece.lstrip(" ") for piece in pieces),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model must {' and '.join(unmet)}")
    scores = tuple(entry.score for entry in model.pieces)
    return PieceModel(
        pieces,
        scores,
        piece_types,
        trainer.eos_id,
        normaliser.add_dummy_prefix,
        trainer.unk_surface,
    )


def encode_texts(
    docs: DataFrame, model: PieceModel, *, end: bool = True, decode: bool = False
) -> DataFrame:
    """Tokenise ``text`` and return ``doc_id`` and the token ``ids``.

    ``end`` appends the EOS token id, and ``decode`` adds the round-tripped text as ``decoded``.

    Returns one row per input row, including null or duplicate ids. Null text is treated as empty, text is never
    truncated, and other columns are dropped.
    """
    encoder = _Encoder(model, end)
    decoder = _Decoder(model)

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            columns = {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
            if decode:
                columns["decoded"] = decoder.decode(columns["ids"])
            yield pa.record_batch(columns)

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return map_batches(
        texts,
        encode_batches,
        "doc_id long, ids array<int>" + (", decoded string" if decode else ""),
    )


def decode_ids(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's token ``ids`` and return ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null and out-of-vocabulary ids decode as the unknown token, and each
    invalid UTF-8 byte becomes the Unicode replacement character.
    """
    decoder = _Decoder(model)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": decoder.decode(batch["ids"])}
            )

    sequences = encoded.select(
        col("doc_id").cast("long"), coalesce("ids", array()).alias("ids")
    )
    return map_batches(sequences, decode_batches, "doc_id long, text string")


class _Encoder:
    def __init__(self, model: PieceModel, end: bool):
        self._end_id = model.end_id if end else None
        self._leading_blank = model.leading_blank
        vocab = {
            piece: i
            for i, piece in enumerate(model.pieces)
            if model.kinds[i] == _NORMAL
        }
        self._splitter = PieceSplitter(
            {piece: model.scores[i] for piece, i in vocab.items()}
        )
        self._ids = np.array(
            [
                _INSIDE,
                *(vocab.get(piece, _AS_BYTES) for piece in self._splitter.pieces[1:]),
            ],
            np.int32,
        )
        self._byte_ids = np.array(
            [token_id for _, token_id in sorted(model.byte_ids().items())], np.int32
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        text_bytes, text_offsets = unpack(self._normalised(texts), np.uint8)
        # Pre-tokenise into words, each including its leading spaces. No piece crosses a word boundary.
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[1:-1] = (text_bytes[1:] == ord(" ")) & (text_bytes[:-1] != ord(" "))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack(text_bytes, word_offsets).dictionary_encode()

        ids, id_offsets = unpack(
            self._encode_words(words.dictionary).take(words.indices), np.int32
        )
        offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)]
        if self._end_id is not None:
            ids = np.insert(ids, offsets[1:], self._end_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _normalised(self, texts: pa.Array) -> pa.Array:
        normalised = pc.replace_substring(texts.fill_null(""), _SPACE_MARKER, " ")
        if not self._leading_blank:
            return normalised
        return pc.if_else(
            pc.equal(normalised, ""),
            normalised,
            pc.utf8_replace_slice(normalised, 0, 0, " "),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids: one per piece, at its first byte, and one per byte of unknown characters."""
        word_bytes, offsets = unpack(words, np.uint8)
        is_lead_byte = word_bytes & 0xC0 != 0x80
        char_indices = (
            np.cumsum(is_lead_byte, dtype=np.int32) - 1 + segment_ids(np.diff(offsets))
        )
        code_points = np.full(
            np.count_nonzero(is_lead_byte) + len(words), SEPARATOR, np.int32
        )
        code_points[char_indices[is_lead_byte]] = np.frombuffer(
            word_bytes.tobytes().decode().encode("utf-32-le"), "<i4"
        )
        ids = self._ids[self._splitter.split(code_points)][char_indices]
        positions = np.flatnonzero(
            (ids == _AS_BYTES) | (is_lead_byte & (ids != _INSIDE))
        )
        token_ids = np.where(
            ids[positions] == _AS_BYTES,
            self._byte_ids[word_bytes[positions]],
            ids[positions],
        )
        return pack(token_ids, np.searchsorted(positions, offsets))


class _Decoder:
    def __init__(self, model: PieceModel):
        byte_ids = model.byte_ids()
        self._unknown_id = model.kinds.index(_UNKNOWN)
        self._invalid_id = byte_ids[0xFF]
        special_tokens = {i: bytes([byte]) for byte, i in byte_ids.items()} | {
            self._unknown_id: model.unknown_text.encode()
        }
        # Each id has a second entry for the start of a text, which strips the dummy prefix added during encoding.
        token_bytes = [
            (
                piece.removeprefix(prefix).encode()
                if model.kinds[i] == _NORMAL
                else special_tokens.get(i, b"")
            )
            for prefix in ("", " " if model.leading_blank else "")
            for i, piece in enumerate(model.pieces)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._is_silent = np.array(model.kinds) == _CONTROL
        self._continues = np.isin(
            np.arange(len(model.pieces)), [byte_ids[byte] for byte in range(0x80, 0xC0)]
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        vocab_size = len(self._is_silent)
        offsets = sequences.offsets.to_numpy() - sequences.offsets[0].as_py()
        ids = sequences.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        is_control = self._is_silent[ids]
        # A multi-byte character cannot span a control token, so invalidate a continuation byte that follows one.
        ids[1:][is_control[:-1] & self._continues[ids[1:]]] = self._invalid_id

        non_control_positions = np.append(np.flatnonzero(~is_control), len(ids))
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += vocab_size
        text_bytes, byte_offsets = unpack(self._spellings.take(ids), np.uint8)
        return _decode_utf8(pack(text_bytes, byte_offsets[offsets]))


def _decode_utf8(encoded: pa.Array) -> pa.Array:
    try:
        return encoded.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (row.decode(errors="surrogateescape") for row in encoded.to_pylist())
        return pa.array(
            [
                re.sub(r"[\udc80-\udcff]", "\N{REPLACEMENT CHARACTER}", row)
                for row in escaped
            ]
        )
