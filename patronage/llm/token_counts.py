"""Count tokens under a unigram model with the Viterbi algorithm, using a trie to share work between pre-tokens.

The forward score of a prefix (the log probability of its best segmentation) does not depend on what follows it, so it
is computed once per trie node. A pre-token's count is read from its terminal node. No token ids are produced.
"""

import math
import struct
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from patronage.llm.execution import map_texts
from patronage.llm.pieces import PieceVocabulary
from patronage.llm.pretokens import PretokenCache, read_vocabulary

# Log-probability penalty for an unknown character relative to the rarest piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0

_COUNT_AND_SCORE = struct.Struct("2d")


def count_tokens(
    docs: DataFrame, model_path: str, scores_are_ranks: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `log_probability` for each text's most likely segmentation under a model.

    The scores of a unigram SentencePiece model are log probabilities, whereas those of a BPE model are only ranks.
    With `scores_are_ranks`, each piece is assigned a Zipf probability based on its position in the vocabulary.
    An out-of-vocabulary character counts as one token per UTF-8 byte, and ties between segmentations are broken by the
    longer last piece. BOS and EOS tokens are not counted, so a null or empty text has 0 tokens and a log probability
    of 0. Rows are processed independently with no shuffle, so null ids and duplicate rows pass through.
    """
    model = read_vocabulary(model_path)

    def count_batch(texts: list[str]) -> list[np.ndarray]:
        vocabulary, cache = _load_vocabulary_and_cache(model, scores_are_ranks)
        totals = np.array(
            [
                pairs.reshape(-1, 2).sum(axis=0)
                for pairs in cache(vocabulary.normalize(texts))
            ]
        )
        return [totals[:, 0].astype(np.int64), totals[:, 1]]

    return map_texts(docs, count_batch, "n_tokens long, log_probability double")


def zipf_log_probabilities(pieces: list[str]) -> dict[str, float]:
    """Return each piece's log probability, with probability inversely proportional to its rank in the list."""
    total = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return {piece: -math.log(rank * total) for rank, piece in enumerate(pieces, 1)}


class UnigramModel:
    """Piece scores stored in a reversed trie, for looking up the pieces that end at a given position."""

    def __init__(self, log_probabilities: Mapping[str, float]):
        self.unknown_score = min(log_probabilities.values()) - UNKNOWN_PENALTY
        self.endings: dict[str, list] = {}
        for piece, score in log_probabilities.items():
            entry = [None, self.endings]
            for character in reversed(piece):
                entry = entry[1].setdefault(character, [-math.inf, {}])
            entry[0] = score


class ForwardTrie:
    """A trie of pre-tokens in which every node holds the forward score and the token count of its prefix."""

    def __init__(self, model: UnigramModel):
        self._model = model
        self._children: dict[int, int] = {}
        self.scores = [0.0]
        self.counts = [0]

    def insert(self, pretoken: str) -> tuple[int, float]:
        """Insert a pre-token and return the token count and score at its terminal node."""
        children = self._children
        node = 0
        path = [node]
        for character in pretoken:
            edge = node << 21 | ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._add_node(pretoken, path)
            path.append(node)
        return self.counts[node], self.scores[node]

    def _add_node(self, pretoken: str, path: list[int]) -> int:
        """Run one Viterbi step: add a node for the character after `path`, scored by the best piece ending there."""
        scores = self.scores
        start = len(path) - 1
        best_score = scores[path[start]] + self._model.unknown_score
        predecessor = None
        suffixes = self._model.endings
        while start >= 0 and (entry := suffixes.get(pretoken[start])):
            piece_score, suffixes = entry
            if (score := scores[path[start]] + piece_score) >= best_score:
                best_score, predecessor = score, path[start]
            start -= 1
        if predecessor is None:
            self.counts.append(
                self.counts[path[-1]] + len(pretoken[len(path) - 1].encode())
            )
        else:
            self.counts.append(self.counts[predecessor] + 1)
        scores.append(best_score)
        return len(scores) - 1


@lru_cache(maxsize=1)
def _load_vocabulary_and_cache(
    model: bytes, scores_are_ranks: bool
) -> tuple[PieceVocabulary, PretokenCache]:
    """Build the vocabulary and cache once per worker. Each batch gets a new trie; only terminal results are cached."""
    vocabulary = PieceVocabulary(model)
    unigram = UnigramModel(
        zipf_log_probabilities(list(vocabulary.ids))
        if scores_are_ranks
        else vocabulary.scores
    )

    def compute_counts_and_scores(pretokens: list[str]) -> Iterator[bytes]:
        trie = ForwardTrie(unigram)
        return (_COUNT_AND_SCORE.pack(*trie.insert(pretoken)) for pretoken in pretokens)

    return vocabulary, PretokenCache(
        compute_counts_and_scores, np.float64, vocabulary.glue()
    )
