"""Quality filters that compare document histograms with per-language reference distributions.

A language reference holds the typical frequencies of eight character classes and of the most common
words. Each document is compared with the language closest on both, so a wrong or missing label does
not penalise it. The metric is the base-2 Jensen-Shannon distance, which ranges from 0 to 1.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_agg, col, expr

from tapeline.llm.batches import sanitize_text, iter_slices, make_text_udf
from tapeline.llm.text_statistics import NON_WORD, TextStatistics
from tapeline.operators.joins import join_lookup
from tapeline.session import materialize

# Frequencies are summed as fixed-point integers ("votes") so totals are independent of row order.
_VOTES_PER_DOCUMENT = 10**6
# Minimum mean votes per document for a word to count as common: a frequency of 0.1%.
_COMMON_WORD_MIN_VOTES = 1000
_SHARE_STEPS = 1000
_MAX_COMMON_WORD_LENGTH = 64
_REFERENCE_BATCH_SIZE = 64
_VOTES_SCHEMA = (
    "lang string, panel long, word string, class long, step long, votes long"
)
_ASSESSMENT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "closest_lang": pa.string(),
        "class_distance": pa.float64(),
        "word_distance": pa.float64(),
    }
)


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of character classes and common words for one language.

    Symbol-only words are tracked separately so they are not lumped in with rare words.
    """

    lang: str
    class_shares: tuple[float, ...]
    word_shares: dict[str, float]
    non_word_share: float = 0.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A document fails the base rules if it is too short or too repetitive.

    It is also dropped if either distance exceeds its threshold. Histograms of short texts are
    noisy, so each distance check requires a minimum length, and its threshold is raised to allow
    for the sampling noise expected at the text's length.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_class_distance: float = 0.16
    min_characters_for_classes: int = 200
    max_word_distance: float = 0.35
    min_words_for_words: int = 100


def fit_references(
    docs: DataFrame,
    common_words: int = 24,
    min_words: int = 50,
    min_documents: int = 5,
    panels: int = 5,
    max_languages: int = 4096,
) -> list[LanguageReference]:
    """Fit one reference per ``lang`` from all its documents with at least ``min_words`` words.

    Each language's documents are bucketed by MinHash into ``panels`` groups and weighted equally
    within a panel. Every frequency is the median across panels. Exact duplicates and almost all
    near-duplicates hash to the same panel, so they cannot skew the reference even if they
    outnumber the language's other documents.

    Two passes avoid shuffling the full vocabulary. The first collects candidate words that reach
    half the common-word threshold within a slice of rows. The remaining slices contribute less
    than half the threshold, so every common word still reaches the other half from its reported
    counts alone. The second pass counts those candidates exactly.

    Null labels and labels with fewer than ``min_documents`` documents are skipped. References are
    sorted by document count, descending. They are all sent to every task, so more than
    ``max_languages`` languages raises ``ValueError``.
    """
    labelled_df = docs.filter("lang IS NOT NULL").select(
        sanitize_text("lang").alias("lang"), sanitize_text().alias("text")
    )

    def collect_stats(candidates: pa.Array | None, min_votes: int) -> list[Row]:
        def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in iter_slices(batch["text"]):
                    yield from _compute_votes(
                        batch[rows], min_words, panels, candidates
                    )

        stats_df = _aggregate_panels_by_language(
            labelled_df.mapInArrow(emit_votes, _VOTES_SCHEMA), min_votes
        )
        lang_stats = stats_df.filter(col("voters") >= min_documents).take(
            max_languages + 1
        )
        if len(lang_stats) > max_languages:
            raise ValueError(f"The labels name more than {max_languages} languages")
        return sorted(lang_stats, key=lambda row: (-row.voters, row.lang))

    approx_stats = collect_stats(None, _COMMON_WORD_MIN_VOTES // 2)
    words = {
        word for row in approx_stats for panel in row.panels for word in panel.words
    }
    exact_stats = (
        collect_stats(pa.array(sorted(words), pa.string()), _COMMON_WORD_MIN_VOTES)
        if approx_stats
        else []
    )
    references = (
        _median_reference(row.lang, row.panels, common_words) for row in exact_stats
    )
    return [reference for reference in references if any(reference.class_shares)]


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return quality metrics and a keep flag for every row, including duplicate or null ids.

    Words are split on ASCII whitespace; null or empty text has no words and fails. Columns are
    ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    closest_lang, class_distance, word_distance``. A distance is null if the text is too short for
    it or there are no references. Ties between references resolve to the first.
    """
    assessed_df = docs.select(
        "doc_id", _assessment_column(references, rules).alias("verdict")
    )
    return assessed_df.select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns."""
    return docs.filter(_assessment_column(references, rules)["kept"])


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Compute the distance between each row of ``counts`` and a reference histogram."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    expected = reference / reference.sum()
    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def _compute_votes(
    docs: pa.RecordBatch, min_words: int, panels: int, candidates: pa.Array | None
) -> Iterator[pa.RecordBatch]:
    """Yield word votes and character-class votes, keyed by language and panel.

    Each document splits its votes among its words and casts one vote for the quantised frequency
    of each class. Only words in ``candidates`` are emitted or, if that is ``None``, words that
    reach half the common-word threshold in this batch.
    """
    stats = TextStatistics(docs["text"])
    n_words = stats.word_counts()
    is_eligible = n_words >= max(min_words, 1)
    langs = docs["lang"].dictionary_encode()
    panel_keys = langs.indices.to_numpy() * panels + (
        stats.min_hashes() % panels
    ).astype(np.int64)

    def build_batch(
        keys: np.ndarray, votes: np.ndarray, **columns: np.ndarray
    ) -> pa.RecordBatch:
        nulls = pa.nulls(len(votes), pa.int64())
        key_columns = {
            "lang": langs.dictionary.take(keys // panels),
            "panel": keys % panels,
        }
        feature_columns = {
            "word": nulls.cast(pa.string()),
            "class": nulls,
            "step": nulls,
        } | columns
        return pa.record_batch(key_columns | feature_columns | {"votes": votes})

    doc_indices, word_ids, words = stats.plain_words()
    lengths = pc.binary_length(words).to_numpy()
    word_mask = (
        is_eligible[doc_indices] & (lengths <= _MAX_COMMON_WORD_LENGTH)[word_ids]
    )
    doc_indices = doc_indices[word_mask]
    word_ids = word_ids[word_mask]
    pairs = pa.array(panel_keys[doc_indices] << 32 | word_ids).dictionary_encode()
    votes = np.bincount(
        pairs.indices, _VOTES_PER_DOCUMENT // n_words[doc_indices]
    ).astype(np.int64)
    packed_keys = pairs.dictionary.to_numpy()
    word_panel_keys = packed_keys >> 32
    word_ids = packed_keys & 0xFFFFFFFF
    if candidates is None:
        emit_mask = (
            2 * votes
            >= _COMMON_WORD_MIN_VOTES
            * np.bincount(panel_keys[is_eligible])[word_panel_keys]
        )
    else:
        emit_mask = pc.is_in(words, candidates).to_numpy(zero_copy_only=False)[word_ids]
    yield build_batch(
        word_panel_keys[emit_mask],
        votes[emit_mask],
        word=words.take(word_ids[emit_mask]),
    )

    histograms = stats.class_histograms()[is_eligible]
    steps = np.rint(_SHARE_STEPS * histograms / histograms.sum(axis=1, keepdims=True))
    rows, classes = np.indices(steps.shape).reshape(2, -1)
    class_columns = {"class": classes, "step": steps.ravel().astype(np.int64)}
    yield build_batch(
        panel_keys[is_eligible][rows], np.ones(steps.size, np.int64), **class_columns
    )


def _aggregate_panels_by_language(votes_df: DataFrame, min_votes: int) -> DataFrame:
    """Aggregate votes into one ``lang, voters, panels`` row per language.

    Each panel lists the words that average at least ``min_votes`` per document.
    """
    group_cols = ["lang", "panel"]
    totals_df = votes_df.groupBy(*group_cols, "word", "class", "step").agg(
        F.sum("votes").alias("votes")
    )
    totals_df = materialize(totals_df)
    median = expr(f"percentile(step, 0.5, votes) / {_SHARE_STEPS} AS share")
    classes_df = (
        totals_df.filter("class IS NOT NULL")
        .groupBy(*group_cols, "class")
        .agg(median, F.sum("votes").alias("documents"))
        .groupBy(*group_cols, "documents")
        .agg(
            expr("sort_array(collect_list(struct(class, share))).share AS class_shares")
        )
    )
    sizes_df = (
        totals_df.filter("class = 0")
        .groupBy(*group_cols)
        .agg(F.sum("votes").alias("documents"))
    )
    words_df = (
        join_lookup(totals_df.filter("word IS NOT NULL"), sizes_df, group_cols)
        .filter(col("votes") >= min_votes * col("documents"))
        .groupBy(*group_cols)
        .agg(expr("map_from_entries(collect_list(struct(word, votes))) AS words"))
    )
    panel = expr("struct(documents, class_shares, nvl(words, map()) AS words)")
    by_language = classes_df.join(words_df, group_cols, "left").groupBy("lang")
    return by_language.agg(
        F.sum("documents").alias("voters"), array_agg(panel).alias("panels")
    )


def _median_reference(
    lang: str, panels: Sequence[Row], common_words: int
) -> LanguageReference:
    """Build a reference from medians across panels. Words not common in a panel count as zero."""
    class_shares = np.median([panel.class_shares for panel in panels], axis=0)
    words = sorted({word for panel in panels for word in panel.words})
    votes = [
        [panel.words.get(word, 0) / panel.documents for word in words]
        for panel in panels
    ]
    shares = dict(zip(words, (np.median(votes, axis=0) / _VOTES_PER_DOCUMENT).tolist()))
    non_word_share = shares.pop(NON_WORD, 0.0)
    top_words = sorted(shares, key=shares.get, reverse=True)[:common_words]
    word_shares = {word: shares[word] for word in top_words if shares[word]}
    return LanguageReference(
        lang, tuple(class_shares.tolist()), word_shares, non_word_share
    )


def _assessment_column(
    references: Sequence[LanguageReference], rules: QualityRules
) -> Column:
    assess_udf = make_text_udf(
        lambda texts: _assess_batch(texts, references, rules), _ASSESSMENT_TYPE
    )
    return assess_udf(sanitize_text())


def _assess_batch(
    texts: pa.Array, references: Sequence[LanguageReference], rules: QualityRules
) -> pa.Array:
    stats = TextStatistics(texts)
    n_words = stats.word_counts()
    n_repeated = stats.repeated_words()
    failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeated_percent * n_words
    )
    is_outlier = np.zeros(len(texts), bool)
    comparison_columns = [pa.nulls(len(texts))] * 3
    if references:
        is_outlier, *comparison_columns = _compare_to_references(
            stats, references, rules
        )
    columns = [
        n_words,
        stats.word_characters(),
        stats.symbols(),
        stats.repeated_lines(),
        n_repeated,
        failed,
        ~failed & ~is_outlier,
        *comparison_columns,
    ]
    arrays = [
        pa.array(column).cast(field.type)
        for column, field in zip(columns, _ASSESSMENT_TYPE)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(_ASSESSMENT_TYPE))


def _compare_to_references(
    stats: TextStatistics, references: Sequence[LanguageReference], rules: QualityRules
) -> tuple[np.ndarray, pa.Array, pa.Array, pa.Array]:
    """Return each text's outlier flag, closest language, class distance and word distance."""
    n_words = stats.word_counts()
    class_counts = stats.class_histograms()
    reference_batches = itertools.batched(references, _REFERENCE_BATCH_SIZE)
    word_matrix = np.concatenate(
        [_word_distances(stats, batch) for batch in reference_batches]
    )
    class_matrix = np.array(
        [
            jensen_shannon_distance(class_counts, np.array(r.class_shares))
            for r in references
        ]
    )
    # Use both distances: on words alone, any text is close to a language with few common words.
    closest = np.hypot(word_matrix, class_matrix).argmin(axis=0)
    closest_indices = closest, np.arange(len(closest))
    word_distance = word_matrix[closest_indices]
    class_distance = class_matrix[closest_indices]

    word_bins = np.array([len(reference.word_shares) + 2 for reference in references])[
        closest
    ]
    too_few_words = n_words < max(rules.min_words_for_words, 1)
    is_word_outlier = word_distance > _noise_adjusted_threshold(
        rules.max_word_distance, word_bins, n_words
    )

    too_few_chars = class_counts.sum(axis=1) < max(rules.min_characters_for_classes, 1)
    # Characters in a word usually share a class, so the effective sample size is the word count.
    is_class_outlier = class_distance > _noise_adjusted_threshold(
        rules.max_class_distance, class_counts.shape[1], n_words
    )

    langs = pa.array([reference.lang for reference in references], pa.string())
    return (
        (is_word_outlier & ~too_few_words) | (is_class_outlier & ~too_few_chars),
        langs.take(pa.array(closest, mask=n_words == 0)),
        pa.array(class_distance, mask=too_few_chars),
        pa.array(word_distance, mask=too_few_words),
    )


def _word_distances(
    stats: TextStatistics, references: Sequence[LanguageReference]
) -> np.ndarray:
    """Return a distance matrix with one row per reference and one column per text.

    The histograms have a bin for each common word, one for non-words and one for all other words.
    """
    vocabulary = sorted(
        {NON_WORD}.union(*(reference.word_shares for reference in references))
    )
    word_index = {word: index for index, word in enumerate(vocabulary)}
    histograms = stats.word_histograms(pa.array(vocabulary, pa.string()))
    n_words, distances = stats.word_counts(), []
    for reference in references:
        common = histograms[
            :, [word_index[word] for word in (*reference.word_shares, NON_WORD)]
        ]
        shares = [*reference.word_shares.values(), reference.non_word_share]
        counts = np.column_stack([common, n_words - common.sum(axis=1)])
        distances.append(
            jensen_shannon_distance(
                counts, np.array([*shares, max(1 - sum(shares), 0)])
            )
        )
    return np.array(distances)


def _noise_adjusted_threshold(
    threshold: float, n_bins: np.ndarray | int, n_samples: np.ndarray
) -> np.ndarray:
    """Raise a distance threshold to allow for twice the divergence expected from sampling noise."""
    expected_divergence = (n_bins - 1) / (8 * math.log(2) * np.maximum(n_samples, 1))
    return np.sqrt(threshold**2 + 2 * expected_divergence)
