"""Build synthetic SentencePiece model variants for tests by serializing the protobuf fields directly."""

import struct
from collections.abc import Mapping

# Piece types of the SentencePiece model format.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
BYTE = 6

_UNIGRAM_WITH_BYTE_FALLBACK = b"\x18\x01\x98\x02\x01"
_KEEP_EXTRA_WHITESPACE = b"\x20\x00"


def build_unigram_model(scores: Mapping[str, float]) -> bytes:
    pieces = [
        serialize_piece("<unk>", UNKNOWN),
        serialize_piece("<s>", CONTROL),
        serialize_piece("</s>", CONTROL),
    ]
    pieces += [serialize_piece(f"<0x{byte:02X}>", BYTE) for byte in range(256)]
    pieces += [
        serialize_piece(text.replace(" ", "▁"), NORMAL, score)
        for text, score in scores.items()
    ]
    return b"".join(
        [
            *pieces,
            _encode_proto_field(2, _UNIGRAM_WITH_BYTE_FALLBACK),
            _encode_proto_field(3, _KEEP_EXTRA_WHITESPACE),
        ]
    )


def serialize_piece(text: str, piece_type: int, score: float = 0.0) -> bytes:
    """Serialize one vocabulary entry. Appending it to a serialized model makes it that model's last piece."""
    return _encode_proto_field(
        1,
        _encode_proto_field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + b"\x18"
        + bytes([piece_type]),
    )


def _encode_proto_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload
