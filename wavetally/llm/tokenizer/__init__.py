"""Encode and decode text exactly as the SentencePiece library does with a BPE model."""

from wavetally.llm.tokenizer.coding import decode_ids, encode_and_decode, encode_text
from wavetally.llm.tokenizer.model import PieceModel

__all__ = ["PieceModel", "decode_ids", "encode_and_decode", "encode_text"]
