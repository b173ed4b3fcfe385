"""Byte-level BPE for a batch of texts, vectorised with NumPy.

The symbols of the batch's distinct words are stored in one flat array. Each pass merges the pair
of lowest rank in every word, then looks up the new pairs by binary search over sorted pair keys.
"""

import json
import re
from itertools import count, product

import numpy as np
import pyarrow as pa

from postlake.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from postlake.llm.pretokens import word_offsets

# Sentinel ranks above all merge ranks. Symbols never merge across a boundary. A pending pair has
# no merge rule yet, but may get one after either symbol merges with its other neighbour.
_BOUNDARY_RANK = np.iinfo(np.int32).max
_PENDING_RANK = _BOUNDARY_RANK - 1

# Bytes that map to the same code point in a vocabulary file. The rest map to U+0100 onwards.
_PRINTABLE = frozenset([*range(33, 127), *range(161, 173), *range(174, 256)])


class ByteBpe:
    """A byte-level BPE tokenizer loaded from a file in the Hugging Face tokenizers format."""

    def __init__(self, file_content: bytes) -> None:
        config = json.loads(file_content)
        _validate_byte_bpe_config(config)
        vocab, merges = config["model"]["vocab"], config["model"]["merges"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        code_points = count(256)
        byte_chars = [
            chr(byte if byte in _PRINTABLE else next(code_points))
            for byte in range(256)
        ]
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_chars)}

        self.special_ids = {
            t["content"].encode(): t["id"] for t in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: content for content, token_id in self.special_ids.items()
        }
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
        self.size = max(id_to_bytes) + 1
        # Unknown IDs decode to the extra empty entry at the end.
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array([vocab[char] for char in byte_chars], np.int32)
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

        ranks = _pair_ranks([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges])
        keys = np.array(
            [left * self.size + right for left, right in ranks] + [self.size**2]
        )
        order = np.argsort(keys)
        self._pair_keys = keys[order].astype(np.min_scalar_type(self.size**2))
        self._pair_ranks = np.array([*ranks.values(), _BOUNDARY_RANK], np.int32)[order]
        byte_pairs = self._byte_ids.repeat(256), np.tile(self._byte_ids, 256)
        self._byte_pair_ranks = self._ranks(*byte_pairs)

    def encode(
        self, texts: pa.Array, special: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, which must not be null, as flat token IDs and per-text offsets.

        Special token strings map to their IDs if ``special`` is true, and are plain text otherwise.
        """
        data, text_offsets = flatten_bytes(texts)
        starts, ends = (
            self._special_spans(data, text_offsets)
            if special
            else np.empty((2, 0), int)
        )
        offsets = word_offsets(data, np.concatenate([text_offsets, starts, ends]))
        if len(starts):
            inner = np.searchsorted(offsets, starts) + 1
            offsets = np.delete(
                offsets, concat_ranges(inner, np.searchsorted(offsets, ends) - inner)
            )
        words = to_binary_array(data, offsets).dictionary_encode()

        word_bytes, byte_offsets = flatten_bytes(words.dictionary)
        tokens = self._merge(word_bytes, byte_offsets)
        for word_id in np.unique(
            words.indices.to_numpy()[np.searchsorted(offsets, starts)]
        ):
            tokens[byte_offsets[word_id] : byte_offsets[word_id + 1]] = -1
            tokens[byte_offsets[word_id]] = self.special_ids[
                words.dictionary[word_id].as_py()
            ]
        valid = tokens >= 0
        encoded = to_list_array(
            tokens[valid], lengths_to_offsets(valid)[byte_offsets]
        ).take(words.indices)
        first_words = np.searchsorted(offsets, text_offsets)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            first_words
        ].astype(np.int64)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode lists of token IDs. Unknown IDs are skipped; invalid UTF-8 becomes U+FFFD."""
        lookup_ids = np.where((ids >= 0) & (ids < self.size), ids, self.size)
        data, token_offsets = flatten_bytes(self._spellings.take(lookup_ids))
        texts = to_binary_array(data, token_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return the ID of the token starting at each byte, or -1 if none."""
        tokens = np.full(len(data), -1, np.int32)
        positions = np.arange(len(data), dtype=np.int32)
        symbols = self._byte_ids.take(data)
        ranks = self._byte_pair_ranks.take(
            data.astype(np.uint16) << 8 | np.roll(data, -1)
        )
        ranks[offsets[1:] - 1] = _BOUNDARY_RANK

        # Boundaries also form inside words, so even very long words soon split into short segments.
        while len(symbols):
            segments = np.concatenate(
                [[0], np.flatnonzero(ranks == _BOUNDARY_RANK) + 1]
            )
            min_ranks = np.minimum.reduceat(ranks, segments[:-1]).repeat(
                np.diff(segments)
            )
            active = min_ranks < _PENDING_RANK
            finished = np.flatnonzero(~active)
            tokens[positions.take(finished)] = symbols.take(finished)

            to_merge = _drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            symbols[to_merge] = self._merged_ids.take(ranks.take(to_merge))
            ranks[to_merge] = ranks.take(to_merge + 1)
            changed = np.zeros(len(symbols), bool)
            changed[to_merge] = True
            active[to_merge + 1] = False
            keep = np.flatnonzero(active)
            symbols = symbols.take(keep)
            ranks = ranks.take(keep)
            positions = positions.take(keep)
            changed = changed.take(keep)

            stale = np.flatnonzero(
                (changed | np.roll(changed, -1)) & (ranks != _BOUNDARY_RANK)
            )
            ranks[stale] = self._ranks(symbols.take(stale), symbols.take(stale + 1))
        return tokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) * self.size + right).astype(self._pair_keys.dtype)
        indices = np.searchsorted(self._pair_keys, keys)
        return np.where(
            self._pair_keys.take(indices) == keys,
            self._pair_ranks.take(indices),
            _BOUNDARY_RANK,
        )

    def _special_spans(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of special tokens, preferring the longest match."""
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        content = data.tobytes()
        offsets = text_offsets.tolist()
        spans = [
            match.span()
            for start, end in zip(offsets, offsets[1:])
            for match in pattern.finditer(content, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T


def _drop_overlapping_pairs(pairs: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in 'aaaaa', starting at the left."""
    if not (np.diff(pairs) == 1).any():
        return pairs
    indices = np.arange(len(pairs))
    runs = run_offsets(pairs - indices)
    return pairs[(indices - runs[parent_indices(runs)]) % 2 == 0]


def _pair_ranks(merges: list[tuple[int, int, int]]) -> dict[tuple[int, int], int]:
    """Rank the mergeable pairs, and mark as pending those that other merges can make mergeable."""
    children = {merged: (left, right) for left, right, merged in merges}
    ranks: dict[tuple[int, int], int] = {}
    undefined = set(children)

    def edge_tokens(token: int, side: int) -> list[int]:
        return (
            [token, *edge_tokens(children[token][side], side)]
            if token in children
            else [token]
        )

    for rank, (left, right, merged) in enumerate(merges):
        if left in undefined or right in undefined or merged not in undefined:
            raise ValueError(
                "Each token must come from one merge, ranked before all that use it."
            )
        undefined.remove(merged)
        for pair in product(edge_tokens(left, 1), edge_tokens(right, 0)):
            ranks.setdefault(pair, _PENDING_RANK)
        ranks[left, right] = rank
    return ranks


def _validate_byte_bpe_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported))
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(
            "Only byte-level BPE without normaliser, prefix or word ends is known."
        )
