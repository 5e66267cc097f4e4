"""Cache tokenizer results so that each distinct pre-token is processed once, not once per occurrence.

A pre-token is a word with its leading spaces or line breaks. Tokens never cross pre-token boundaries.
"""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.errors import InvalidSettingsError, MissingInputError

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
CACHE_BYTES = 64 * 2**20

_ENTRY = pa.schema(
    {"pretoken": pa.large_string(), "tag": pa.int32(), "numbers": pa.large_binary()}
)
_N_TAGS = 2**21
_BYTE_TAGS = np.random.default_rng(0).integers(_N_TAGS, size=(16, 256), dtype=np.int32)
_MAX_CHUNKS = 256


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the `TOKENIZER_DIR` directory."""
    if TOKENIZER_FOLDER_VARIABLE not in os.environ:
        raise InvalidSettingsError(
            f"Set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {name}"
        )
    return os.path.join(os.environ[TOKENIZER_FOLDER_VARIABLE], name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file. The bytes are serialized with the tasks, so executors do not need the file."""
    if not Path(path).is_file():
        raise MissingInputError(f"There is no tokenizer at {path}")
    return Path(path).read_bytes()


class PretokenCache:
    """Size-bounded cache that maps each text to the concatenated numeric values of its pre-tokens.

    `compute_fn` receives the distinct uncached pre-tokens and returns the packed values of each. Texts are split before
    every space and line feed, unless the preceding character is in `no_split_chars` and so may share a token with it.
    """

    def __init__(
        self,
        compute_fn: Callable[[list[str]], Iterable[bytes]],
        dtype: type,
        no_split_chars: str,
        max_bytes: int = CACHE_BYTES,
    ):
        self._compute = compute_fn
        self._dtype = np.dtype(dtype)
        self._max_bytes = max_bytes
        self._known = (
            _ENTRY.empty_table()
        )  # A dict would take four times the memory per entry.
        # Indexed by the two bytes before a separator. A false positive on a multi-byte character only skips a split.
        self._ends_in_glue = np.zeros((256, 256), bool)
        for encoded in map(str.encode, no_split_chars):
            self._ends_in_glue[
                encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]
            ] = True

    @property
    def n_bytes(self) -> int:
        return self._known.nbytes

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        pretokens, text_offsets = self._cut(texts)
        dict_encoded = pretokens.dictionary_encode()
        _, offsets_buffer, data_buffer = (
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices).buffers()
        )
        value_offsets = (
            np.frombuffer(offsets_buffer, np.int64)[text_offsets]
            // self._dtype.itemsize
        )
        return np.split(
            np.frombuffer(data_buffer, self._dtype, value_offsets[-1]),
            value_offsets[1:],
        )[:-1]

    def _cut(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens and each text's offset into it. The last offset is the total count."""
        encoded = [text.encode() for text in texts]
        starts = np.cumsum([0, *map(len, encoded)])
        data = np.frombuffer(b"".join(encoded), np.uint8)
        seps = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[seps] = ~self._ends_in_glue[
            data.take(seps - 2, mode="clip"), data.take(seps - 1, mode="clip")
        ]
        is_boundary[starts] = True
        offsets = np.flatnonzero(is_boundary)
        pretokens = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return pretokens, np.searchsorted(offsets, starts)

    def _look_up(self, distinct_pretokens: pa.Array) -> pa.Array:
        """Return each pre-token's packed values. A hash prefilter prunes most cache entries before comparing text."""
        hashes = _hash_pretokens(distinct_pretokens)
        is_requested = np.zeros(_N_TAGS, bool)
        is_requested[hashes] = True
        candidates = self._known.filter(is_requested[self._known["tag"].to_numpy()])
        indices = (
            pc.index_in(distinct_pretokens, candidates["pretoken"])
            .fill_null(-1)
            .to_numpy()
        )

        is_miss = indices < 0
        misses = distinct_pretokens.filter(is_miss)
        computed = pa.array(
            list(self._compute(misses.to_numpy(zero_copy_only=False).tolist())),
            pa.large_binary(),
        )
        self._remember(pa.table([misses, hashes[is_miss], computed], schema=_ENTRY))
        values = pa.concat_arrays([computed, *candidates["numbers"].chunks])
        return values.take(
            np.where(is_miss, is_miss.cumsum() - 1, len(misses) + indices)
        )

    def _remember(self, entries: pa.Table) -> None:
        cached = pa.concat_tables([self._known, entries])
        # Evict the newest entries first, since frequent pre-tokens tend to be cached early.
        while len(cached) and cached.nbytes > self._max_bytes:
            cached = cached.slice(0, len(cached) * 3 // 4)
        self._known = (
            cached.combine_chunks()
            if cached["pretoken"].num_chunks > _MAX_CHUNKS
            else cached
        )


def to_id_list_array(ids: list[np.ndarray]) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow list array of int32 ids, with one list per input array."""
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.int32), *ids], dtype=np.int32)
    )


def _hash_pretokens(pretokens: pa.Array) -> np.ndarray:
    """Compute a small tabulation hash of each pre-token by summing one random value per (position, byte) pair."""
    _, offsets_buffer, data_buffer = pretokens.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(pretokens) + 1)
    positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
    byte_hashes = _BYTE_TAGS[
        positions % len(_BYTE_TAGS), np.frombuffer(data_buffer, np.uint8, offsets[-1])
    ]
    return np.add.reduceat(byte_hashes, offsets[:-1], dtype=np.int32) % _N_TAGS
