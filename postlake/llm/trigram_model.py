"""Language identification using naive Bayes over the byte trigrams of words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    lower,
    pmod,
    trim,
    xxhash64,
)

from postlake.llm.arrays import flatten_bytes, split_text_batches
from postlake.llm.workers import Batches, map_batches, sanitise_text

# The code for a language that the model does not know.
UNDETERMINED = "und"

# These limits cap the model size at 128 MB, regardless of the training data.
MAX_LANGUAGES = 512
_NUM_BUCKETS = 2**16
# The expected fraction of trigrams from other languages, e.g. in names and quotations.
_FOREIGN_SHARE = 0.05
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class TrigramModel:
    """Per-language trigram log-likelihood ratios against a uniform distribution."""

    known: tuple[str, ...]
    weights: np.ndarray

    @property
    def languages(self) -> tuple[str, ...]:
        """The known languages followed by ``UNDETERMINED``, whose trigram distribution is uniform."""
        return (*self.known, UNDETERMINED)

    def likelihoods(self, texts: pa.Array) -> pa.Array:
        """Return each text's likelihoods, normalised to sum to 1, or null if it has no letters."""
        buckets, offsets = _hash_trigrams(texts)
        has_letters = np.diff(offsets) > 0
        scores = np.zeros((len(texts), len(self.languages)))
        for lang_idx, weights in enumerate(self.weights):
            sums = np.add.reduceat(
                weights.take(buckets), offsets[:-1][has_letters], dtype=float
            )
            # Each byte appears in three trigrams but should count as evidence only once.
            scores[has_letters, lang_idx] = sums / 3
        probs = np.exp(scores - scores.max(axis=1, keepdims=True))
        probs /= probs.sum(axis=1, keepdims=True)
        list_offsets = pa.array(
            np.arange(len(texts) + 1) * len(self.languages), pa.int32()
        )
        return pa.ListArray.from_arrays(
            list_offsets, probs.ravel(), mask=pa.array(~has_letters)
        )


def fit_trigram_model(
    labelled_docs: DataFrame, rows_per_language: int = 10_000
) -> TrigramModel:
    """Fit a model on ``(text, lang)``, sampling up to about ``rows_per_language`` texts per language.

    Texts are sampled by hash, deduplicated and used in full. Rows with a missing text or label are
    ignored; if no rows remain, the model has no known languages.
    """
    docs = labelled_docs.select(
        lower(trim("lang")).alias("lang"), sanitise_text("text").alias("text")
    )
    docs = docs.filter(~col("lang").isin("", UNDETERMINED))
    doc_counts = dict(docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"There are more than {MAX_LANGUAGES} language codes; clean them first."
        )
    if not doc_counts:
        return TrigramModel((), np.empty((0, _NUM_BUCKETS), np.float32))

    languages = sorted(doc_counts)
    lang_idx = (array_position(lit(languages), col("lang")) - 1).cast("int")
    doc_count = get(lit([doc_counts[lang] for lang in languages]), lang_idx)
    sample = docs.filter(pmod(xxhash64("text"), doc_count) < rows_per_language)
    count_table = (
        map_batches(
            sample.select(lang_idx.alias("language"), "text").distinct(),
            _count_trigrams,
            "language long, bucket long, n long",
        )
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
    counts[count_table["language"].to_numpy(), count_table["bucket"].to_numpy()] = (
        count_table["n"].to_numpy()
    )
    has_trigrams = counts.any(axis=1)
    frequencies = counts[has_trigrams] / counts[has_trigrams].sum(axis=1, keepdims=True)
    weights = np.log((1 - _FOREIGN_SHARE) * _NUM_BUCKETS * frequencies + _FOREIGN_SHARE)
    return TrigramModel(
        tuple(lang for lang, keep in zip(languages, has_trigrams) if keep), weights
    )


def _count_trigrams(batches: Batches) -> Batches:
    counts: dict[int, np.ndarray] = {}
    for batch in split_text_batches(batches, "text"):
        for lang_idx in batch["language"].unique().to_pylist():
            buckets, _ = _hash_trigrams(
                batch["text"].filter(pc.equal(batch["language"], lang_idx))
            )
            counts[lang_idx] = counts.get(lang_idx, 0) + np.bincount(
                buckets, minlength=_NUM_BUCKETS
            )
    for lang_idx, n in counts.items():
        nonzero = np.flatnonzero(n)
        lang_indices = np.full(len(nonzero), lang_idx)
        yield pa.record_batch(
            {"language": lang_indices, "bucket": nonzero, "n": n[nonzero]}
        )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each letter byte. Return the buckets and per-text offsets."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    data, offsets = flatten_bytes(padded)
    letters = data.tobytes().translate(_LETTERS_ONLY) + b"   "
    starts = np.flatnonzero(np.frombuffer(letters, np.uint8)[1:] != ord(" "))
    byte_windows = np.ndarray(len(data), "<u4", letters, strides=1)
    # Multiplicative hashing, with 2**32 divided by the golden ratio.
    buckets = (byte_windows[starts] & 0xFFFFFF) * np.uint32(0x9E3779B1) >> 16
    return buckets.astype(np.intp), np.searchsorted(starts, offsets)
