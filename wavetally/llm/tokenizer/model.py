"""Read the vocabulary and settings of a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

from wavetally.errors import SourceError

# SentencePiece represents a space with this character.
SPACE_MARK = "▁"

# Enum values for piece types and the model type, as defined by the file format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2

# Protobuf field numbers for the model, piece, trainer and normalizer messages.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while (byte := stream.read(1)[0]) >= 0x80:
        value |= (byte & 0x7F) << shift
        shift += 7
    return value | byte << shift


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )


@dataclass(frozen=True)
class PieceModel:
    """Piece texts, merge scores and types, indexed by token id. Texts use plain spaces instead of ``SPACE_MARK``."""

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    adds_space: bool = True
    unknown_text: str = " ⁇ "

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a model from a file on the submitting machine. Executors receive it with their tasks.

        Only BPE models with byte fallback and no text normalization are supported. Other models raise
        ``SourceError`` because they would produce incorrect encodings.
        """
        fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        pieces = [
            dict(_iter_protobuf_fields(piece))
            for field_number, piece in fields
            if field_number == _PIECES
        ]
        sections = dict(fields)
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(sections.get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        kinds = tuple(piece.get(_KIND, NORMAL) for piece in pieces)
        texts = tuple(
            piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces
        )
        normal_pieces = {text for text, kind in zip(texts, kinds) if kind == NORMAL}
        violations = {
            "is not of type BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "lacks byte fallback": not trainer.get(_BYTE_FALLBACK),
            "maps characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "squeezes white space": normalizer.get(_SQUEEZE_SPACES, True),
            "marks spaces unusually": trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, True),
            "has user-defined or unused pieces": set(kinds)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
            "lacks characters of its own pieces": set("".join(normal_pieces))
            - normal_pieces,
        }
        if reasons := [
            reason for reason, is_violated in violations.items() if is_violated
        ]:
            raise SourceError(
                f"The model {path} is not supported: it {' and '.join(reasons)}"
            )
        return cls(
            texts=texts,
            scores=tuple(
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ),
            kinds=kinds,
            adds_space=bool(normalizer.get(_DUMMY_PREFIX, True)),
            unknown_text=trainer.get(
                _UNKNOWN_SURFACE, cls.unknown_text.encode()
            ).decode(),
        )

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a mapping from piece text to token id for the given piece type."""
        return {
            text: token_id
            for token_id, text in enumerate(self.texts)
            if self.kinds[token_id] == kind
        }

    def byte_ids(self) -> list[int]:
        """Return the byte fallback token ids for byte values 0 to 255."""
        ids = self.ids_of(BYTE)
        return [ids[f"<0x{byte:02X}>"] for byte in range(256)]
