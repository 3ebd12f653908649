"""Toxicity scoring for text deobfuscated by the noisy-channel decoder.

The scorer is a noisy-OR model over word and word-stem features (``cues``). Each occurrence of a feature makes a text
toxic with a feature-specific probability, so an insult has the same effect regardless of text length, and harmless
words contribute nothing. A feature that sometimes appears in clean texts gets a low probability and only matters when
repeated. There is no built-in word list: features and their probabilities are learnt from labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstrata.llm import text_arrays as arrays
from orderstrata.llm.deobfuscation import Deobfuscator
from orderstrata.llm.tables import scratch_tables, select_texts, sanitize_utf8
from orderstrata.llm.tasks import (
    Batches,
    Columns,
    slice_batches,
    map_batches,
    text_slices,
)
from orderstrata.llm.text_arrays import Words

TOXICITY_THRESHOLD = 0.3
STEM_LENGTHS = range(4, 11)
# Maximum occurrences counted per feature and text, so that length alone cannot make a text toxic.
SATURATION = 4
# Minimum log-likelihood gain over the base rate, in nats, for a feature to be a candidate.
MIN_GAIN = 10.0
# Prevents a word from becoming a feature just because a single text repeats it.
MIN_TOXIC_TEXTS = 2
# Pseudocount of clean texts added to every feature, which shrinks redundant and spurious features towards zero.
PRIOR_CLEAN_TEXTS = 2.0
EM_STEPS = 300
MIN_STRENGTH = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity classifier.

    ``cues`` holds the features (words, or stems ending in ``-``) and ``strengths`` their probabilities. ``leak`` is the
    score of a text with no matching features.
    """

    deobfuscator: Broadcast
    cues: pa.Array
    strengths: np.ndarray
    leak: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        max_features: int = 8_192,
    ) -> "ToxicityModel":
        """Fit the character model on all ``docs``, and the scorer on ``labels`` (columns ``doc_id`` and ``toxic``).

        Training uses at most ``max_examples`` labelled documents, sampled by a hash of their id, and the top
        ``max_features`` features by gain. Null labels and labels without a document are ignored, conflicting labels
        resolve to toxic, and identical texts are deduplicated. If there are no toxic examples, every score is 0.
        """
        spark = docs.sparkSession
        deobfuscator = spark.sparkContext.broadcast(Deobfuscator.fit(docs))
        texts = select_texts(docs)
        targets = labels.select(
            F.col("doc_id").cast("long"),
            (F.col("toxic").cast("int") > 0).alias("toxic"),
        ).dropna()
        targets = (
            targets.groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .join(texts, "doc_id", "left_semi")
        )
        with scratch_tables(spark) as store:
            sample = store(
                targets.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
            )
            examples = (
                texts.join(F.broadcast(sample), "doc_id")
                .select("text", "toxic")
                .distinct()
            )
            examples = store(
                examples.withColumn("text", _deobfuscate_column(deobfuscator, "text"))
            )
            num_examples, num_toxic = examples.agg(
                F.count("*"), F.count_if("toxic")
            ).first()
            if not num_toxic:
                return cls(deobfuscator, pa.array([], pa.string()), np.zeros(0), 0.0)
            candidates = (
                _select_candidate_features(examples, num_toxic / num_examples)
                .limit(max_features)
                .toArrow()
            )
            vocab = candidates["cue"].combine_chunks()
            toxic_features = (
                _build_feature_lists(examples.filter("toxic"), vocab)
                .toArrow()["cues"]
                .combine_chunks()
            )
        strengths, leak = _fit_noisy_or(
            toxic_features, candidates["mentions"].to_numpy(), num_examples
        )
        keep_mask = strengths >= MIN_STRENGTH
        return cls(deobfuscator, vocab.filter(keep_mask), strengths[keep_mask], leak)

    def restored(self, column: str = "text") -> Column:
        """Return the lowercased, deobfuscated text that the scorer uses."""
        return _deobfuscate_column(self.deobfuscator, column)

    def score(self, column: str = "text") -> Column:
        """Return the probability that the text as a whole is toxic. Null or empty text scores ``leak``."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [self._score(texts[rows]) for rows in text_slices(texts)]
                )
            )

        return F.arrow_udf(score_batch, "double")(sanitize_utf8(column))

    def keep_clean(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged. Each row is scored independently."""
        return docs.filter(self.score() < threshold)

    def _score(self, texts: pa.Array) -> np.ndarray:
        rows, features, _ = _extract_features(
            self.deobfuscator.value.restore(texts), self.cues
        )
        return _noisy_or(rows, features, self.strengths, self.leak, len(texts))


def _deobfuscate_column(deobfuscator: Broadcast, column: str) -> Column:
    def restore_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [deobfuscator.value.restore(texts[rows]) for rows in text_slices(texts)]
        )

    return F.arrow_udf(restore_batch, "string")(sanitize_utf8(column))


def _extract_features(
    texts: pa.Array, vocab: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and vocabulary index of each feature occurrence, along with the vocabulary.

    If ``vocab`` is None, it is built from all features found in ``texts``.
    """
    words = Words.of_letters(texts)
    distinct_words = words.distinct.cast(pa.string())
    word_lengths = pc.utf8_length(distinct_words).to_numpy()
    terms = [distinct_words]
    word_ids = [np.arange(len(distinct_words))]
    for stem_length in STEM_LENGTHS:
        word_ids.append(np.flatnonzero(word_lengths > stem_length))
        stems = pc.utf8_slice_codeunits(
            distinct_words.take(word_ids[-1]), 0, stem_length
        )
        terms.append(pc.binary_join_element_wise(stems, "", "-"))
    terms = pa.concat_arrays(terms)
    vocab = terms.unique() if vocab is None else vocab
    features = pc.index_in(terms, vocab).fill_null(-1).to_numpy()
    word_ids, features = arrays.distinct_pairs(
        np.concatenate(word_ids)[features >= 0], features[features >= 0]
    )

    counts = np.bincount(word_ids, minlength=len(distinct_words))
    occurrences = features[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(counts)[words.ids], counts[words.ids]
        )
    ]
    rows = np.repeat(arrays.offsets_to_row_indices(words.offsets), counts[words.ids])
    return *arrays.sorted_pairs(rows, occurrences, at_most=SATURATION), vocab


def _select_candidate_features(examples: DataFrame, base_rate: float) -> DataFrame:
    """Return features whose share of occurrences in toxic texts clearly exceeds ``base_rate``, highest gain first."""

    def count_features(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            rows, features, vocab = _extract_features(batch["text"])
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
            is_first = arrays.differs_from_previous(
                rows
            ) | arrays.differs_from_previous(features)
            subsets = {
                "mentions": features,
                "hits": features[is_toxic],
                "toxic_texts": features[is_toxic & is_first],
            }
            yield {"cue": vocab} | {
                name: np.bincount(ids, minlength=len(vocab))
                for name, ids in subsets.items()
            }

    counts = map_batches(
        examples,
        count_features,
        "cue string, mentions long, hits long, toxic_texts long",
    )
    totals = (
        counts.groupBy("cue")
        .sum()
        .toDF(*counts.columns)
        .filter(F.col("toxic_texts") >= MIN_TOXIC_TEXTS)
    )
    mentions, hits = F.col("mentions"), F.col("hits")
    gain = sum(
        F.coalesce(count * F.log(F.try_divide(count, mentions * class_prior)), F.lit(0))
        for count, class_prior in ((hits, base_rate), (mentions - hits, 1 - base_rate))
    )
    return totals.filter((hits > mentions * base_rate) & (gain >= MIN_GAIN)).orderBy(
        gain.desc(), "cue"
    )


def _build_feature_lists(examples: DataFrame, vocab: pa.Array) -> DataFrame:
    def list_features(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            rows, ids, _ = _extract_features(batch["text"], vocab)
            yield {
                "cues": arrays.list_array(
                    ids,
                    arrays.lengths_to_offsets(np.bincount(rows, minlength=len(batch))),
                )
            }

    return map_batches(examples, list_features, "cues array<int>")


def _noisy_or(
    rows: np.ndarray,
    features: np.ndarray,
    strengths: np.ndarray,
    leak: float,
    num_rows: int,
) -> np.ndarray:
    return 1 - (1 - leak) * np.exp(
        np.bincount(rows, np.log1p(-strengths)[features], num_rows)
    )


def _fit_noisy_or(
    toxic_features: pa.Array, feature_counts: np.ndarray, num_examples: int
) -> tuple[np.ndarray, float]:
    """Estimate feature strengths and the leak probability by expectation maximisation.

    Only toxic texts need per-text feature lists; clean texts contribute through the aggregate counts.
    """
    rows = arrays.offsets_to_row_indices(arrays.list_offsets(toxic_features))
    features = toxic_features.flatten().to_numpy().astype(np.int64)
    strengths = np.full(len(feature_counts), MIN_STRENGTH)
    leak = len(toxic_features) / (num_examples + PRIOR_CLEAN_TEXTS)
    for _ in range(EM_STEPS):
        inv_probs = 1 / np.maximum(
            _noisy_or(rows, features, strengths, leak, len(toxic_features)), 1e-12
        )
        strengths *= np.bincount(features, inv_probs[rows], len(feature_counts)) / (
            feature_counts + PRIOR_CLEAN_TEXTS
        )
        leak *= inv_probs.sum() / (num_examples + PRIOR_CLEAN_TEXTS)
    # Round so that the result does not depend on floating-point summation order.
    return strengths.round(9), round(float(leak), 9)
