"""Filter out texts that are too short, too repetitive, or too divergent from every language in the corpus.

Each language reference has two histograms: character classes, and the most common words plus an "other" bin.
All-caps text, symbol noise and tables shift the first. Menus, keyword lists and gibberish shift the second. Texts
are scored against both by Jensen-Shannon distance, which ranges from 0 (identical) to 1 (disjoint).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.arrays import (
    compute_histograms,
    find_in_sorted,
    salt_hashes,
    struct_array,
)
from tallyhouse.llm.steps import DOC_ID, prepare_workers, read_corpus, store
from tallyhouse.llm.texts import (
    CLASSES,
    TEXT,
    Spans,
    Texts,
    apply_text_udf,
    slice_batches,
)

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

# A language id is the hash of its code. Null also gets a hash and is treated as a separate language.
_LANGUAGE = "xxhash64(string(lang))"

# Broadcast limit on the total number of common words (16 bytes each) across all references.
MAX_REFERENCE_WORDS = 1 << 19

# Number of text slices whose word counts are pre-aggregated before Spark sums them.
_SLICES_PER_TALLY = 12

_MEASURES_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, class_distance double, word_distance double"""


@dataclass(frozen=True)
class DivergenceThresholds:
    """Maximum allowed distances between a text and its nearest reference.

    Short texts have high sampling noise, so two adjustments apply. Each check is skipped below its minimum length.
    Otherwise the squared threshold is raised by ``noise / length``, matching how noise inflates a squared distance.
    """

    class_distance: float = 0.22
    class_noise: float = 10.0
    min_characters: int = 150
    word_distance: float = 0.3
    word_noise: float = 6.0
    min_words: int = 25

    def exceeded(self) -> str:
        """Return a SQL predicate on the metric columns that is true if either threshold is exceeded."""
        checks = (
            (
                "class_distance",
                self.class_distance,
                self.class_noise,
                "word_chars",
                self.min_characters,
            ),
            (
                "word_distance",
                self.word_distance,
                self.word_noise,
                "n_words",
                self.min_words,
            ),
        )
        return " OR ".join(
            f"({length_col} >= {min_length} AND pow({distance_col}, 2) > {threshold**2}D + try_divide({noise}D, {length_col}))"
            for distance_col, threshold, noise, length_col, min_length in checks
        )


@dataclass(frozen=True)
class LanguageReference:
    """A language's character class distribution, sorted common-word hashes, and word distribution ("other" last)."""

    language: int
    class_shares: np.ndarray
    common_words: np.ndarray
    word_shares: np.ndarray


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance from each row of ``counts`` to ``reference``, which must sum to 1."""
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        _entropy((probs + reference) / 2) - (_entropy(probs) + _entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def fit_references(
    docs: DataFrame, common_words: int = 32, min_language_words: int = 5000
) -> list[LanguageReference]:
    """Fit reference distributions per ``lang`` from all texts that pass the base rules.

    The largest language always gets a reference. Others need at least ``min_language_words``, since a handful of
    texts would only be compared with themselves. The broadcast limit allows about 16,000 references of the default
    size, twice the number of real languages. More than that suggests a bad ``lang`` column and raises ``ValueError``.
    Fitting on a trusted corpus gives stricter references than fitting on the corpus being filtered.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(*named_columns(language=_LANGUAGE, text=TEXT))
    partial_counts = texts.mapInArrow(
        _count_terms, "language bigint, is_word boolean, term bigint, n bigint"
    )
    term_counts = partial_counts.groupBy("language", "is_word", "term").agg(
        *named_columns(n="sum(n)")
    )
    # Spark applies the top-k limit per language within each task before shuffling for this window.
    rank_expr = "row_number() OVER (PARTITION BY language, is_word ORDER BY n DESC, term) AS rank"
    top_terms = store(
        term_counts.selectExpr("*", rank_expr).filter(
            f"rank <= {max(common_words, len(CLASSES) + 1)}"
        )
    )
    language_sizes = top_terms.filter(f"NOT is_word AND term = {len(CLASSES)}")
    (min_size,) = language_sizes.selectExpr(
        f"least(max(n), {min_language_words})"
    ).first()
    languages = language_sizes.filter(f"n >= {min_size}").select("language")
    if (n_languages := languages.count()) * common_words > MAX_REFERENCE_WORDS:
        raise ValueError(
            f"the references of {n_languages} languages are too large to broadcast; check the column lang"
        )

    terms, references = defaultdict(list), []
    for row in (
        top_terms.join(broadcast(languages), "language")
        .filter(f"NOT is_word OR rank <= {common_words}")
        .collect()
    ):
        terms[row.language, row.is_word].append((row.term % 2**64, row.n))
    for language in sorted({language for language, _ in terms}):
        _, totals = np.array(sorted(terms[language, False]), np.uint64).T
        words, word_counts = np.array(sorted(terms[language, True]), np.uint64).T
        class_counts, n_words = totals[:-1], totals[-1]
        word_shares = np.append(word_counts, n_words - word_counts.sum()) / n_words
        references.append(
            LanguageReference(
                language, class_counts / class_counts.sum(), words, word_shares
            )
        )
    return references


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: DivergenceThresholds = DivergenceThresholds(),
) -> DataFrame:
    """Return the ``doc_id``, quality metrics and ``kept`` flag for each document.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` counts ``SYMBOLS``,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words
    covered by a repeated 5-gram. ``base_failed`` is true for fewer than ten words or more than 20% repeated words.
    Any other text is kept unless a distance to the nearest language exceeds its threshold.

    Null text is treated as empty and fails. Distances are null if there are no words or no references. Long texts
    are not truncated. Each text is compared with the nearest reference regardless of its ``lang``, and ties go to
    the first reference. Rows are scored independently, so null ids, duplicate ids and duplicate rows pass through.
    Other columns are ignored, and empty input gives empty output.
    """
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return _with_quality_columns(docs, DOC_ID, references, thresholds).select(
        "doc_id", *base_columns, "kept", "class_distance", "word_distance"
    )


def drop_poor_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: DivergenceThresholds = DivergenceThresholds(),
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, preserving all columns. Requires no shuffle."""
    return (
        _with_quality_columns(docs, "struct(*) AS row", references, thresholds)
        .filter("kept")
        .select("row.*")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit references on the corpus and return each document's quality metrics and ``kept`` flag."""
    docs = read_corpus(spark, data_dir)
    return assess_quality(docs, fit_references(docs))


def _with_quality_columns(
    docs: DataFrame,
    passthrough_expr: str,
    references: Sequence[LanguageReference],
    thresholds: DivergenceThresholds,
) -> DataFrame:
    spark = docs.sparkSession
    broadcast_refs = spark.sparkContext.broadcast(references)
    metrics = apply_text_udf(
        spark,
        lambda texts: _compute_measures(broadcast_refs.value, texts),
        _MEASURES_SCHEMA,
    )
    scored = docs.select(expr(passthrough_expr), metrics.alias("measures"))
    is_divergent = f"coalesce({thresholds.exceeded()}, false)"
    return scored.select("*", "measures.*").selectExpr(
        "*", f"NOT (base_failed OR {is_divergent}) AS kept"
    )


def _compute_measures(
    references: Sequence[LanguageReference], texts: Texts
) -> pa.Array:
    words = texts.words()
    n_repeat_words = _count_repeated_words(words)
    if references:
        distances = [
            pa.array(distance, mask=words.counts == 0)
            for distance in _nearest_reference_distances(references, words)
        ]
    else:
        distances = [pa.nulls(len(texts), pa.float64())] * 2
    return struct_array(
        n_words=words.counts,
        word_chars=texts.count(texts.first_bytes & ~texts.blanks),
        n_symbols=texts.count(
            np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
        ),
        n_dup_lines=_count_duplicate_lines(words),
        n_repeat_words=n_repeat_words,
        base_failed=_fails_base_rules(words.counts, n_repeat_words),
        class_distance=distances[0],
        word_distance=distances[1],
    )


def _nearest_reference_distances(
    references: Sequence[LanguageReference], words: Spans
) -> np.ndarray:
    """Return class and word distances, shape (2, n_texts), to the reference that minimizes their sum per text."""
    class_counts = _class_counts(words.texts)
    n_texts = len(words.texts)
    vocab = np.unique(
        np.concatenate([reference.common_words for reference in references])
    )
    vocab_indices = find_in_sorted(vocab, words.hashes)
    text_indices = words.owners[vocab_indices >= 0]
    vocab_indices = vocab_indices[vocab_indices >= 0]
    nearest = np.full((2, n_texts), np.inf)
    for reference in references:
        bins = find_in_sorted(reference.common_words, vocab)[vocab_indices]
        word_counts = compute_histograms(
            text_indices[bins >= 0],
            bins[bins >= 0],
            (n_texts, len(reference.common_words)),
        )
        word_counts = np.column_stack(
            [word_counts, words.counts - word_counts.sum(axis=1)]
        )
        distances = jensen_shannon(
            class_counts, reference.class_shares
        ), jensen_shannon(word_counts, reference.word_shares)
        nearest = np.where(sum(distances) < sum(nearest), distances, nearest)
    return nearest


def _fails_base_rules(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _count_repeated_words(words: Spans) -> np.ndarray:
    repeat_starts = words.recurring(REPEAT_WINDOW)
    is_repeated = np.zeros(len(words), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.texts))


def _count_duplicate_lines(words: Spans) -> np.ndarray:
    lines = words.texts.lines()
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    _, first_indices = np.unique(
        salt_hashes(lines.hashes, lines.owners)[has_word], return_index=True
    )
    return np.bincount(
        np.delete(lines.owners[has_word], first_indices), minlength=len(words.texts)
    )


def _class_counts(texts: Texts) -> np.ndarray:
    classes = np.where(texts.first_bytes, texts.classes, np.uint8(len(CLASSES)))
    counts = [
        np.bincount(classes[start:end], minlength=len(CLASSES) + 1)
        for start, end in pairwise(texts.offsets)
    ]
    return np.array(counts)[:, :-1]


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts per language, plus non-word terms for each character class and the word total."""
    for chunk in batched(
        (_extract_valid_terms(*batch_slice) for batch_slice in slice_batches(batches)),
        _SLICES_PER_TALLY,
    ):
        for language in set().union(*chunk):
            slice_totals, hashes = zip(
                *(terms[language] for terms in chunk if language in terms)
            )
            totals, (words, word_counts) = sum(slice_totals), np.unique(
                np.concatenate(hashes), return_counts=True
            )
            yield pa.record_batch(
                {
                    "language": np.full(len(totals) + len(words), language),
                    "is_word": np.arange(len(totals) + len(words)) >= len(totals),
                    "term": np.append(np.arange(len(totals)), words.view(np.int64)),
                    "n": np.append(totals, word_counts),
                }
            )


def _extract_valid_terms(
    rows: pa.RecordBatch, texts: Texts
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each language to (class and word totals, word hashes) for the texts that pass the base rules."""
    languages = rows["language"].to_numpy()
    words = texts.words()
    is_valid = ~_fails_base_rules(words.counts, _count_repeated_words(words))
    counts = np.column_stack([_class_counts(texts), words.counts])
    masks = (
        (language, is_valid & (languages == language))
        for language in set(languages[is_valid].tolist())
    )
    return {
        language: (counts[mask].sum(axis=0), words.hashes[mask[words.owners]])
        for language, mask in masks
    }
