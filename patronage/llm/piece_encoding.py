"""Exact backtracking encoding, and decoding, for SentencePiece BPE models.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair, encoded on its own, yields the same two
pieces. The encoder therefore takes the longest piece that is compatible with the previous one, falls back to shorter
pieces, and backtracks when none is compatible. Failed positions are memoized and never retried, which keeps the running
time linear in the length of the text.
"""

import math
from array import array
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.errors import InvalidSettingsError, require_columns
from patronage.llm.execution import map_texts, prepare_workers
from patronage.llm.pieces import PieceVocabulary
from patronage.llm.pretokens import PretokenCache, to_id_list_array, read_vocabulary

PAIR_CACHE_SIZE = 2**18

_PROBE_PIECES = 1_000


def encode_documents(
    docs: DataFrame, model_path: str, add_end: bool = True, round_trip: bool = False
) -> DataFrame:
    """Tokenize each text, returning `doc_id` and the same `token_ids` as the SentencePiece library.

    `add_end` appends the EOS id, and `round_trip` adds the detokenized text as `decoded` in the same pass. The model
    must be a BPE model with byte fallback and no user-defined symbols: each worker first checks a probe text against
    the library and fails the job if the ids differ. A null or empty text yields only the EOS id, if requested, and
    decodes to an empty string. Ties between merges go to the leftmost. Rows are processed independently: null ids and
    duplicate rows pass through, and there is no shuffle.
    """
    model = read_vocabulary(model_path)

    def encode_batch(texts: list[str]) -> list:
        vocabulary = _load_vocabulary(model)
        cache = _load_cache(model)
        eos = np.array([vocabulary.processor.eos_id()] if add_end else [], np.int32)
        ids = [
            np.concatenate([text_ids, eos])
            for text_ids in cache(vocabulary.normalize(texts))
        ]
        if round_trip:
            return [
                to_id_list_array(ids),
                [vocabulary.processor.decode(text_ids.tolist()) for text_ids in ids],
            ]
        return [to_id_list_array(ids)]

    return map_texts(
        docs,
        encode_batch,
        "token_ids array<int>" + (", decoded string" if round_trip else ""),
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode `token_ids`, returning `doc_id` and `text`. Null arrays give an empty string; null tokens are skipped."""
    require_columns(encoded, ("doc_id", "token_ids"), "the encoded documents")
    prepare_workers(encoded.sparkSession)
    model = read_vocabulary(model_path)

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        processor = _load_vocabulary(model).processor
        return pa.array(
            [processor.decode(ids.values.to_numpy().tolist()) for ids in token_ids],
            pa.string(),
        )

    return encoded.select(
        "doc_id",
        decode(F.coalesce(F.array_compact("token_ids"), F.array())).alias("text"),
    )


class BacktrackingEncoder:
    """Splits a pre-token into the same pieces as BPE merging. Every single character counts as a piece."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        reachable = {
            piece for piece in scores if len(piece) > 1 and self.merge(piece) == [piece]
        }
        self.unreachable = [
            piece for piece in scores if len(piece) > 1 and piece not in reachable
        ]
        self._matcher = ahocorasick.Automaton()
        self._next_shorter = {}
        for piece in reachable:
            self._matcher.add_word(piece, piece)
            prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
            self._next_shorter[piece] = next(
                filter(reachable.__contains__, prefixes), piece[0]
            )
        self._matcher.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(
            lambda left, right: self.merge(left + right) == [left, right]
        )

    def merge(self, text: str) -> list[str]:
        """Apply the model's BPE merges to `text`. This takes quadratic time and is only used on one or two pieces."""
        pieces = list(text)
        while len(pieces) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(pieces)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            i = scores.index(best_score)
            pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
        return pieces

    def split(self, pretoken: str) -> list[str]:
        longest_matches = [*pretoken, None]
        for last_index, piece in self._matcher.iter(pretoken):
            longest_matches[last_index + 1 - len(piece)] = piece

        failed_bitset = bytearray(len(pretoken) // 8 + 1)
        pieces: list[str] = []
        position, piece = 0, longest_matches[0]
        while piece is not None:
            end = position + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and (
                not pieces or self._compatible(pieces[-1], piece)
            ):
                pieces.append(piece)
                position, piece = end, longest_matches[end]
            elif len(piece) > 1:
                piece = self._next_shorter[piece]
            else:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)
        return pieces


@lru_cache(maxsize=1)
def _load_vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


@lru_cache(maxsize=1)
def _load_cache(model: bytes) -> PretokenCache:
    vocabulary = _load_vocabulary(model)
    encoder = BacktrackingEncoder(vocabulary.scores)
    packed_ids = {
        piece: array("i", [piece_id]).tobytes()
        for piece, piece_id in vocabulary.ids.items()
    }

    def byte_fallback(character: str) -> bytes:
        return array(
            "i", [vocabulary.byte_ids[byte] for byte in character.encode()]
        ).tobytes()

    def encode(pretoken: str) -> bytes:
        return b"".join(
            [
                packed_ids.get(piece) or byte_fallback(piece)
                for piece in encoder.split(pretoken)
            ]
        )

    # Concatenated pieces have many possible segmentations, so this probe distinguishes BPE from other algorithms.
    pieces = list(vocabulary.ids)
    probe = "".join(
        [*pieces[:: len(pieces) // _PROBE_PIECES + 1], *encoder.unreachable]
    )
    if (
        encode(*vocabulary.normalize([probe]))
        != array("i", vocabulary.processor.encode(probe)).tobytes()
    ):
        raise InvalidSettingsError(
            "The SentencePiece model must be of merge type and have no user-defined symbols"
        )
    return PretokenCache(
        lambda pretokens: map(encode, pretokens), np.int32, vocabulary.glue()
    )
