"""Column expressions for tokenizing and detokenizing. Both process whole texts and require no shuffle."""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wavetally.llm.batches import map_batches, sizes_of
from wavetally.llm.tokenizer.model import (
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from wavetally.llm.tokenizer.prefix_table import PrefixTableEncoder

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_text(text: Column, model: PieceModel) -> Column:
    """Encode text as token ids, without BOS or EOS tokens. Null or empty text yields an empty array."""
    return map_batches(
        _to_utf8_bytes(text), _get_cached_encoder(model), _TOKEN_IDS_TYPE
    )


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null or empty array yields an empty string.

    Control tokens produce no output, and each invalid UTF-8 byte is replaced with U+FFFD. Null and
    out-of-vocabulary ids are decoded as the unknown piece.
    """
    return map_batches(ids.cast("array<int>"), _Decoder(model), pa.string())


def encode_and_decode(text: Column, model: PieceModel) -> Column:
    """Return a struct of token ``ids`` and their ``decoded`` text, using a single round trip to Python."""
    encode = _get_cached_encoder(model)
    decode = _Decoder(model)

    def encode_and_decode_batch(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

    return map_batches(
        _to_utf8_bytes(text),
        encode_and_decode_batch,
        pa.struct({"ids": _TOKEN_IDS_TYPE, "decoded": pa.string()}),
    )


def _to_utf8_bytes(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit(""))).cast("binary")


def _bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int32)


class _Encoder:
    """Splits texts into words at byte pairs that occur in no piece, then encodes each distinct word once."""

    def __init__(self, model: PieceModel) -> None:
        self._lead = b" " * model.adds_space
        self._table = PrefixTableEncoder(model)
        self._is_apart = np.ones(1 << 16, bool)
        byte_pairs = {
            left << 8 | right
            for text in model.ids_of(NORMAL)
            for left, right in pairwise(text.encode())
        }
        self._is_apart[list(byte_pairs)] = False

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalized = [
            text and self._lead + text.replace(SPACE_MARK.encode(), b" ")
            for text in texts.to_pylist()
        ]
        content = np.frombuffer(b"".join(normalized), np.uint8)
        text_offsets = _bounds(list(map(len, normalized)))

        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._is_apart[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(
            pa.binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        distinct_offsets = _bounds(sizes_of(words.dictionary))
        distinct_bytes = np.frombuffer(
            words.dictionary.buffers()[2] or b"", np.uint8, distinct_offsets[-1]
        )
        ids, id_offsets = self._table.encode(distinct_bytes, distinct_offsets)
        ids_by_word = pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids).take(
            words.indices
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(np.searchsorted(word_offsets, text_offsets)),
            ids_by_word.values,
        )


# Building the lookup tables takes a few seconds, so the encoder is cached and serialized with the tasks.
_get_cached_encoder = lru_cache(maxsize=4)(_Encoder)


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        self._unknown = model.kinds.index(UNKNOWN)
        kinds = np.array(model.kinds)
        self._is_control = kinds == CONTROL
        starts_with_space = np.array([text.startswith(" ") for text in model.texts])
        self._has_added_space = starts_with_space & (kinds == NORMAL) & model.adds_space
        surfaces = [
            b"" if is_control else text.encode()
            for text, is_control in zip(model.texts, self._is_control)
        ]
        surfaces[self._unknown] = model.unknown_text.encode()
        for byte, token_id in enumerate(model.byte_ids()):
            surfaces[token_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.binary())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        text_offsets = _bounds(sizes_of(id_lists))
        # A multi-byte character cannot span a control token, so start a new run after each one.
        run_offsets = np.union1d(
            text_offsets, np.flatnonzero(self._is_control[ids]) + 1
        ).astype(np.int32)
        runs = pc.binary_join(
            pa.ListArray.from_arrays(run_offsets, self._surfaces.take(ids)), b""
        ).to_pylist()
        has_added_space = self._has_added_space[ids[run_offsets[:-1]]].tolist()

        texts = []
        for start, stop in pairwise(
            np.searchsorted(run_offsets, text_offsets).tolist()
        ):
            nonempty_runs = [run for run in range(start, stop) if runs[run]]
            text = "".join(_decode_utf8(runs[run]) for run in nonempty_runs)
            texts.append(
                text[1:]
                if nonempty_runs and has_added_space[nonempty_runs[0]]
                else text
            )
        return pa.array(texts, pa.string())


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", content.decode(errors="surrogateescape"))
