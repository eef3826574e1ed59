"""Hierarchical language identification: predict the language family, then the language within it.

Both stages use one-vs-one voting among linear SVMs over the byte unigrams and hashed byte trigrams of the full
text. Within-family classifiers are trained only on that family's languages, so their weights focus on the features
that distinguish closely related languages. Each classifier is fitted in its own task, and prediction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.arrays import Batches, map_batches
from panelcast.functions.sql import quoted
from panelcast.llm.batches import (
    as_text,
    to_byte_buffer,
    counts_to_offsets,
    struct_array,
    slice_values,
    with_batch_udf,
)
from panelcast.llm.svm import fit_svm
from panelcast.llm.tables import LANG, TEXT
from panelcast.llm.words import SPACE

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any other label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_FEATURE_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Training data is augmented with excerpts of these lengths, in features, so that short texts are recognized.
_EXCERPT_LENGTHS = (16, 32, 96)
_EXAMPLE_SCHEMA = (
    "label string, draw long, length long, indices array<long>, values array<double>"
)

LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages grouped by family, and SVM weights for each pair of families or of languages in a family.

    A positive margin favors the first class of a pair.
    """

    families: tuple[LanguageGroup, ...]
    machines: Mapping[tuple[LanguageGroup, LanguageGroup], np.ndarray]

    @classmethod
    def fit(
        cls,
        labeled_df: DataFrame,
        texts_per_language: int = 1000,
        families: Mapping[str, Sequence[str]] = FAMILIES,
        text_column: str = TEXT,
        label_column: str = LANG,
    ) -> LanguageModel:
        """Train on at most ``texts_per_language`` distinct, untruncated texts per label, sampled by hash.

        Rows with a null label and texts with no letters are ignored. Duplicate texts count once.
        """
        label = F.col(quoted(label_column)).cast("string").alias("label")
        train_df = labeled_df.select(label, as_text(text_column).alias("text")).filter(
            "label IS NOT NULL"
        )
        sample_df, labels = _sample_per_label(
            train_df.filter(F.col("text").rlike(r"\p{L}")), texts_per_language
        )

        family_by_code = {
            code: ("", name) for name, codes in families.items() for code in codes
        }
        keyed_labels = sorted(
            (family_by_code.get(label, (label,)), label) for label in labels
        )
        label_groups = tuple(
            tuple(label for _, label in members)
            for _, members in groupby(keyed_labels, lambda pair: pair[0])
        )
        class_sets = [
            label_groups,
            *([(label,) for label in family] for family in label_groups),
        ]
        class_pairs = [
            class_pair
            for classes in class_sets
            for class_pair in combinations(classes, 2)
        ]
        return cls(
            label_groups, _fit_svms(sample_df, class_pairs) if class_pairs else {}
        )

    def predict(self, docs: DataFrame, text_column: str = TEXT) -> DataFrame:
        """Add ``lang_pred`` and a confidence ``score`` from 0 (ambiguous) to 1 (a wide margin in every comparison).

        Each row is classified independently, using only its full text. Texts that are null or have no letters
        get ``und`` with score 0, as do all texts if the model has no languages. Ties go to the first class.
        Existing columns are preserved unless they share a name with an output column. Empty input gives an
        empty result.
        """
        return with_batch_udf(
            docs, self._predict, "lang_pred string, score double", as_text(text_column)
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        margins = np.zeros(len(texts))
        if self.families:
            features, counts = _extract_features(texts)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            family_preds, family_margins = self._tournament(
                self.families, features, counts
            )
            for family_idx, family in enumerate(self.families):
                mask = has_letter & (family_preds == family_idx)
                classes = [(label,) for label in family]
                lang_preds, lang_margins = self._tournament(
                    classes, features[np.repeat(mask, counts)], counts[mask]
                )
                labels[mask], margins[mask] = np.take(family, lang_preds), np.minimum(
                    lang_margins, family_margins[mask]
                )
        return struct_array(
            lang_pred=pa.array(labels, pa.string()),
            score=np.tanh(np.maximum(margins, 0)),
        )

    def _tournament(
        self, classes: Sequence[LanguageGroup], features: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the index of the class with the most one-vs-one votes for each text, and its minimum margin.

        Ties are broken by the largest minimum margin.
        """
        votes = np.zeros((len(classes), len(counts)))
        min_margins = np.full((len(classes), len(counts)), np.inf)
        for i, j in combinations(range(len(classes)), 2):
            feature_weights = self.machines[classes[i], classes[j]].take(features)
            margins = np.add.reduceat(
                feature_weights, counts_to_offsets(counts)[:-1]
            ) / np.sqrt(counts)
            for class_idx, class_margins in ((i, margins), (j, -margins)):
                votes[class_idx] += class_margins > 0
                np.minimum(
                    min_margins[class_idx], class_margins, out=min_margins[class_idx]
                )
        predictions = np.argmax(votes + np.tanh(min_margins) / 4, axis=0)
        return predictions, min_margins[predictions, np.arange(len(counts))]


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.05,
    text_column: str = TEXT,
    label_column: str = LANG,
) -> DataFrame:
    """Keep the rows whose language is identified with at least ``min_score``, and set their label to that language.

    If the model has no languages, only texts with no letters are dropped and labels are left unchanged.
    """
    if not model.families:
        return docs.filter(as_text(text_column).rlike(r"\p{L}"))
    predictions = model.predict(
        docs.select(F.struct("*").alias("row"), F.col(quoted(text_column)).alias(TEXT))
    )
    accepted_df = predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    relabeled_row = F.col("row").withField(quoted(label_column), F.col("lang_pred"))
    return accepted_df.select(relabeled_row.alias("row")).select("row.*")


def _sample_per_label(df: DataFrame, sample_size: int) -> tuple[DataFrame, list[str]]:
    """Return the texts with the ``sample_size`` smallest hashes per label, and the list of labels.

    An approximate distinct count sets a hash cutoff per label, so only slightly more rows than needed are shuffled.
    """
    df = df.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
    counts = dict(df.groupBy("label").agg(F.approx_count_distinct("draw")).collect())
    if not counts:
        return df, []
    hash_cutoffs = [
        (1.3 * sample_size + 30) / count * 2**63 for count in counts.values()
    ]
    candidates = df.filter(
        F.col("draw")
        < F.map_from_arrays(F.lit(list(counts)), F.lit(hash_cutoffs))[F.col("label")]
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    ranked_df = candidates.dropDuplicates(["label", "draw"]).withColumn("rank", rank)
    return ranked_df.filter(F.col("rank") <= sample_size).drop("rank"), list(counts)


def _fit_svms(
    sample_df: DataFrame, class_pairs: list[tuple[LanguageGroup, LanguageGroup]]
) -> dict[tuple[LanguageGroup, LanguageGroup], np.ndarray]:
    def fit_pair(examples: pa.Table) -> pa.Table:
        pair_idx = examples["contest"][0].as_py()
        examples = examples.sort_by(
            [(name, "ascending") for name in ("draw", "label", "length")]
        )
        targets = [
            1 if label in class_pairs[pair_idx][0] else -1
            for label in examples["label"].to_pylist()
        ]
        sparse_vectors = zip(examples["indices"], examples["values"])
        rows = [
            (indices.values.to_numpy(), values.values.to_numpy())
            for indices, values in sparse_vectors
        ]
        weights = fit_svm(rows, targets, 2**_FEATURE_BITS).astype(np.float32)
        return pa.table(
            {"contest": examples["contest"][:1], "weights": [weights.tobytes()]}
        )

    examples = map_batches(sample_df, _build_examples, _EXAMPLE_SCHEMA)
    pair_exprs = (
        F.when(F.col("label").isin(*positive, *negative), pair_idx)
        for pair_idx, (positive, negative) in enumerate(class_pairs)
    )
    examples = examples.withColumn(
        "contest", F.explode(F.array_compact(F.array(*pair_exprs)))
    )
    fitted = (
        examples.groupBy("contest")
        .applyInArrow(fit_pair, "contest int, weights binary")
        .collect()
    )
    return {
        class_pairs[pair_idx]: np.frombuffer(weights, np.float32)
        for pair_idx, weights in fitted
    }


def _build_examples(batches: Batches) -> Batches:
    """Convert each text and a few excerpts of it to feature counts divided by the square root of their sum.

    The L2 norm is clipped to 1; otherwise a long mixed-language text would dominate and stall convergence.
    """

    def generate_examples(rows: pa.RecordBatch) -> Iterator[dict]:
        features, counts = _extract_features(rows["text"])
        for row, (start, end) in zip(
            rows.drop_columns("text").to_pylist(),
            pairwise(counts_to_offsets(counts).tolist()),
        ):
            lengths = [
                length for length in _EXCERPT_LENGTHS if length < end - start
            ] + [end - start]
            for length in lengths:
                offset = start + row["draw"] % (end - start - length + 1)
                indices, frequencies = np.unique(
                    features[offset : offset + length].astype(np.int64),
                    return_counts=True,
                )
                values = frequencies / np.sqrt(length)
                yield row | {
                    "length": length,
                    "indices": indices,
                    "values": values / max(np.linalg.norm(values), 1),
                }

    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_values(batch["text"])
    ):
        yield pa.RecordBatch.from_pylist(list(generate_examples(rows)))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hashed trigrams and byte unigrams of all texts, and the feature count of each text.

    Runs of ASCII non-letters are collapsed to one space. Unigrams are included because related languages often
    differ by a letter that only one of them uses.
    """
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    is_letter = (data - ord("a") < 26) | (data > 0x7F)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    counts = np.array(
        [np.count_nonzero(keep_mask[start:end]) for start, end in pairwise(offsets)]
    )
    normalized = np.append(
        np.maximum(data * is_letter, SPACE)[keep_mask], np.full(3, SPACE, np.uint8)
    )
    features = (
        np.ndarray(len(normalized) - 3, "<u4", normalized, strides=(1,)) & 0xFFFFFF
    )
    features *= _HASH_MULTIPLIER
    features >>= 32 - _FEATURE_BITS
    # A text's last trigram would cross into the next text, so its slot is used for the intercept instead.
    features[np.cumsum(counts) - 1] = 0
    return (
        np.column_stack([features.astype(np.uint16), normalized[:-3]]).ravel(),
        2 * counts,
    )
