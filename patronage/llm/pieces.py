"""Vocabulary lookup and text normalization for a SentencePiece model."""

import re

from sentencepiece import SentencePieceProcessor

from patronage.errors import InvalidSettingsError

SPACE_MARK = "▁"


class PieceVocabulary:
    """A model's non-special pieces with their ids and scores. The whitespace marker is replaced by a plain space."""

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self.byte_ids)):
            raise InvalidSettingsError(
                "The SentencePiece model must have byte fallback"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self.ids = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(processor.get_piece_size())
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self.scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in self.ids.items()
        }

    def normalize(self, texts: list[str]) -> list[str]:
        return [
            self.processor.normalize(text).replace(SPACE_MARK, " ") for text in texts
        ]

    def glue(self) -> str:
        """Return the characters that directly precede a space or newline within any piece."""
        before_whitespace = re.compile(r".(?=[ \n])", re.DOTALL)
        return "".join(
            {
                character
                for piece in self.ids
                for character in before_whitespace.findall(piece)
            }
        )
