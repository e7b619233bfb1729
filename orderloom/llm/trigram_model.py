"""A hashed byte-trigram model that scores the likelihood of a text in each language."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.batches import to_list_array, values_in
from orderloom.llm.columns import text_or_empty
from orderloom.operators.ordering import top_per_group
from orderloom.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_CELL_BITS = 16
_CELLS = 2**_CELL_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TRIGRAM_BATCH_SIZE = 2**16
_MIN_UNSEEN_MASS = 0.01
_SPACE = ord(" ")
# Digits and ASCII punctuation carry little language signal, so map them to spaces.
_LETTERS_ONLY_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)
)


def language_code(tag: Column) -> Column:
    """Extract the primary language from a tag such as ``en-GB``, or null if the tag is invalid."""
    return F.nullif(
        F.regexp_extract(F.lower(tag), r"^\s*([a-z]{2,3})(?![a-z])", 1), F.lit("")
    )


def _trigram_cells(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all trigrams in the normalized text, in bounded batches."""
    raw = np.frombuffer(
        f" {text.lower()} ".encode().translate(_LETTERS_ONLY_TABLE), np.uint8
    )
    is_letter = raw != _SPACE
    normalized = raw[np.append(True, is_letter[1:] | is_letter[:-1])]
    for start in range(0, len(normalized) - 2, _TRIGRAM_BATCH_SIZE):
        buf = normalized[start : start + _TRIGRAM_BATCH_SIZE + 2].astype(np.uint32)
        yield (buf[:-2] << 16 | buf[1:-1] << 8 | buf[2:]) * _HASH_MULTIPLIER >> (
            32 - _CELL_BITS
        )


@dataclass(frozen=True, eq=False)
class TrigramModel:
    """Per-language trigram statistics. The last entry, ``und``, represents all other languages.

    Attributes:
        languages: language codes, in the order of the model's outputs.
        log_odds: per language and hash bucket, the log ratio of the bucket's probability to its
            probability under ``und``, which is uniform over buckets.
    """

    languages: tuple[str, ...]
    log_odds: np.ndarray

    def log_likelihoods(self, spark: SparkSession, text: Column) -> Column:
        """Return an array of the full text's log likelihood per language, up to a constant.

        Each letter appears in three trigrams, so the sum is divided by three.
        """
        broadcast_log_odds = spark.sparkContext.broadcast(self.log_odds)

        @F.arrow_udf("array<double>")
        def score(texts: pa.Array) -> pa.Array:
            log_odds = broadcast_log_odds.value
            totals = np.zeros((len(texts), len(log_odds)))
            for total, doc_text in zip(totals, values_in(texts)):
                for buckets in _trigram_cells(doc_text or ""):
                    total += log_odds.take(buckets, axis=1).sum(axis=1)
            return to_list_array(list(totals / 3), np.float64)

        return score(F.make_valid_utf8(text))


def _count_trigrams(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_CELLS, np.int64)
    for batch in batches:
        for text in values_in(batch["text"]):
            for buckets in _trigram_cells(text):
                np.add.at(counts, buckets, 1)
    yield pa.record_batch({"language": [key[0].as_py()], "counts": [counts.tobytes()]})


def _log_odds(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell smoothed log odds; more distinct trigrams imply more unseen mass."""
    total = counts.sum()
    n_distinct = np.count_nonzero(counts)
    unseen_mass = max(_MIN_UNSEEN_MASS, n_distinct / (total + n_distinct))
    return np.log(unseen_mass + (1 - unseen_mass) * _CELLS * counts / total)


def train_trigram_model(
    labeled_docs: DataFrame,
    *,
    examples_per_language: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> TrigramModel:
    """Train the model on at most ``examples_per_language`` full texts per label.

    Examples are sampled by a hash of their ids. Rows whose label is null, ``und`` or not a language
    tag are ignored, as are languages whose examples contain no letters. With no examples, the model
    contains only ``und``. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    sample_key = F.col("lot")
    examples = labeled_docs.select(
        language_code(F.col(label_col).cast("string")).alias("language"),
        (F.shiftrightunsigned(F.xxhash64(id_col), 11) / 2.0**53).alias("lot"),
        F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
    ).filter(F.col("language") != UNDETERMINED)
    threshold = F.greatest(examples_per_language / F.count("*"), F.min(sample_key))
    thresholds = materialize(examples.groupBy("language").agg(threshold.alias("bar")))
    if thresholds.count() > MAX_LANGUAGES:
        raise ValueError(f"{label_col} holds more than {MAX_LANGUAGES} languages.")
    sampled = examples.join(F.broadcast(thresholds), "language").filter(
        sample_key <= F.col("bar")
    )
    counts_df = (
        top_per_group(
            sampled, ["language"], [sample_key, "text"], examples_per_language
        )
        .groupBy("language")
        .applyInArrow(_count_trigrams, "language string, counts binary")
    )
    counts = {
        lang: np.frombuffer(packed, np.int64)
        for lang, packed in sorted(counts_df.collect())
    }
    log_odds = {lang: _log_odds(freqs) for lang, freqs in counts.items() if freqs.any()}
    log_odds[UNDETERMINED] = np.zeros(_CELLS)
    return TrigramModel(tuple(log_odds), np.array(list(log_odds.values()), np.float32))
