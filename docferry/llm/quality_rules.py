"""Rule-based quality filtering on text length, repetition and similarity to the text's language.

Similarity is measured by the Jensen-Shannon distance, from 0 to 1, between the language's reference
distributions and two histograms of the text: character classes and common words. All rules run as a
single column expression, with no shuffle or Python UDF.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import prevent_filter_pushdown, field
from docferry.llm.columns import (
    NON_WHITESPACE_PATTERN,
    let,
    index_range,
    text_or_empty,
    total,
    with_struct_fields,
    split_on_whitespace,
)
from docferry.llm.tables import save

SYMBOLS = r"#*$%&|<>"
# Each character is counted in the first class it matches. An implicit final class holds all unmatched characters.
CHARACTER_CLASSES = {
    "white space": r"\x20\x09-\x0D",
    "a to z": "a-z",
    "capitals": r"\p{Lu}",
    "other letters": r"\p{L}\p{M}",
    "digits": r"\p{N}",
    "punctuation": ".,;:?¿¡'’\"“”„«»()–—、。，：；？「」『』（）《》،؛؟।-",
}


@dataclass(frozen=True)
class LanguageReference:
    """Character and word frequencies of typical prose, as percentages."""

    # Percentage of all characters in each of CHARACTER_CLASSES, followed by the unmatched remainder.
    characters: Sequence[float]
    # The most common words, in lowercase, mapped to their percentage of all words.
    words: Mapping[str, float]


# Rounded frequencies in general written prose.
LANGUAGE_REFERENCES = {
    "en": LanguageReference(
        (16.5, 77.0, 2.7, 0.1, 0.7, 2.8, 0.2),
        {
            "the": 6.0,
            "of": 3.0,
            "and": 2.7,
            "to": 2.4,
            "a": 2.0,
            "in": 1.8,
            "is": 1.0,
            "that": 1.0,
            "for": 0.9,
            "it": 0.8,
            "was": 0.7,
            "on": 0.7,
            "with": 0.7,
            "as": 0.6,
            "be": 0.6,
            "by": 0.5,
        },
    ),
    "fr": LanguageReference(
        (15.5, 75.0, 2.2, 3.2, 0.7, 3.2, 0.2),
        {
            "de": 5.0,
            "la": 2.7,
            "le": 2.1,
            "et": 2.0,
            "les": 1.7,
            "des": 1.5,
            "à": 1.5,
            "en": 1.3,
            "un": 1.0,
            "du": 1.0,
            "une": 0.8,
            "que": 0.8,
            "est": 0.7,
            "pour": 0.7,
            "dans": 0.7,
            "qui": 0.7,
        },
    ),
    "de": LanguageReference(
        (13.8, 76.0, 5.0, 1.6, 0.7, 2.7, 0.2),
        {
            "der": 3.3,
            "die": 3.2,
            "und": 2.4,
            "in": 1.6,
            "den": 1.1,
            "von": 1.0,
            "zu": 0.9,
            "das": 0.9,
            "mit": 0.9,
            "sich": 0.7,
            "des": 0.7,
            "auf": 0.7,
            "für": 0.7,
            "ist": 0.7,
            "im": 0.7,
            "nicht": 0.6,
        },
    ),
    "es": LanguageReference(
        (16.3, 76.0, 2.4, 2.0, 0.7, 2.4, 0.2),
        {
            "de": 6.5,
            "la": 4.0,
            "que": 3.0,
            "el": 3.0,
            "en": 2.7,
            "y": 2.6,
            "a": 2.0,
            "los": 1.7,
            "se": 1.3,
            "del": 1.2,
            "las": 1.1,
            "un": 1.0,
            "por": 1.0,
            "con": 0.9,
            "no": 0.9,
            "una": 0.8,
        },
    ),
}
# Fallbacks for other languages: prose with and without spaces between words.
# Lowercase letters of all scripts share one class.
FALLBACK_REFERENCES = (
    LanguageReference((15.5, 0.0, 2.2, 78.5, 0.7, 2.9, 0.2), {}),
    LanguageReference((2.0, 0.0, 0.5, 87.0, 1.5, 8.5, 0.5), {}),
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality rules."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeated_percent: int = 30
    max_character_distance: float = 0.23
    max_word_distance: float = 0.28
    # Below these lengths a histogram is unreliable, so its rule is skipped.
    characters_needed: int = 100
    words_needed: int = 50


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    thresholds: QualityThresholds = QualityThresholds(),
    references: Mapping[str, LanguageReference] = LANGUAGE_REFERENCES,
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each row.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
      that duplicate an earlier line), ``n_repeat_words`` (words in n-grams that occur more than once);
    - ``base_failed``: too few words, or too many repeated words;
    - ``character_distance`` and ``word_distance``: null if the text is too short to measure reliably;
    - ``kept``: all rules pass. Distance thresholds are relaxed to allow for sampling noise at the text's length.

    A null or empty text has zero counts and is rejected. Languages are matched case-insensitively on the primary
    subtag, so ``en-US`` is ``en``. If the tag is null or has no reference, characters are compared with the
    closest of ``FALLBACK_REFERENCES`` and the word distance is skipped; use ``fit_references`` to add languages.
    Texts are not truncated, and duplicate rows get identical results. Existing columns with an output's name
    are overwritten, and all others are preserved. Empty input yields empty output.
    """
    all_refs = _references_literal(
        [*references.items(), *((None, reference) for reference in FALLBACK_REFERENCES)]
    )
    supported_tag = let(
        _primary_language_tag(lang), lambda tag: F.when(tag.isin(list(references)), tag)
    )
    matching_refs = let(
        supported_tag,
        lambda tag: F.filter(all_refs, lambda ref: ref["lang"].eqNullSafe(tag)),
    )
    common_words = sorted(
        {word for reference in references.values() for word in reference.words}
    )

    def compute_metrics(content: Column, words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _count_character_classes(content, words).alias("classes"),
            F.length(F.regexp_replace(content, f"[^{SYMBOLS}]+", ""))
            .cast("long")
            .alias("n_symbols"),
            _count_duplicate_lines(content).cast("long").alias("n_dup_lines"),
            _count_duplicate_ngram_words(words, thresholds.repeat_window).alias(
                "n_repeat_words"
            ),
            _filter_matching_words(words, common_words).alias("common"),
            matching_refs.alias("references"),
        )

    metrics_expr = let(
        text_or_empty(text),
        lambda content: let(
            split_on_whitespace(content), lambda words: compute_metrics(content, words)
        ),
    )
    return with_struct_fields(
        docs, let(metrics_expr, lambda metrics: _evaluate_rules(metrics, thresholds))
    )


def fit_references(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    min_share: float = 0.001,
    min_word_percent: float = 0.5,
) -> dict[str, LanguageReference]:
    """Fit language references from all texts in a known-good corpus, using two aggregations.

    To bound the result size, a language must account for at least ``min_share`` of all words, and a common
    word for at least ``min_word_percent`` of its language's words. Null texts and tags are ignored, and
    empty input yields no references.
    """
    tagged_df = docs.select(
        _primary_language_tag(lang).alias("tag"), text_or_empty(text).alias("content")
    ).filter("tag != ''")
    tagged_df = tagged_df.withColumn("words", split_on_whitespace(F.col("content")))
    counts = F.array_prepend(
        _count_character_classes(F.col("content"), F.col("words")), F.size("words")
    )
    sums = [F.sum(F.col("counts")[i]) for i in range(len(CHARACTER_CLASSES) + 2)]
    totals_df = save(
        tagged_df.select("tag", prevent_filter_pushdown(counts).alias("counts"))
        .groupBy("tag")
        .agg(F.array(*sums))
    )
    n_words = field(totals_df.columns[1])[0]
    min_words = max(min_share * (totals_df.agg(F.sum(n_words)).first()[0] or 0), 1)
    totals_by_lang = dict(totals_df.filter(n_words >= min_words).collect())

    word_counts = (
        tagged_df.select("tag", F.explode("words").alias("word"))
        .groupBy("tag", F.lower("word").alias("word"))
        .count()
    )
    word_stats = word_counts.join(
        F.broadcast(totals_df.filter(n_words >= min_words)), "tag"
    )
    percent = 100 * F.col("count") / n_words
    common_words = {tag: {} for tag in totals_by_lang}
    for tag, word, freq in sorted(
        word_stats.filter(percent >= min_word_percent)
        .select("tag", "word", percent)
        .collect()
    ):
        common_words[tag][word] = freq
    return {
        tag: LanguageReference(
            [100 * count / sum(class_counts) for count in class_counts],
            common_words[tag],
        )
        for tag, (_, *class_counts) in totals_by_lang.items()
    }


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two probability arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return F.sqrt(F.greatest(total(terms, "double") / 2, F.lit(0.0)))


def _evaluate_rules(metrics: Column, thresholds: QualityThresholds) -> Column:
    n_words = metrics["n_words"]
    n_chars = total(metrics["classes"])

    def character_distance(reference: Column) -> Column:
        whitespace, a_to_z, uppercase, other_letters, *rest = (
            metrics["classes"][i] for i in range(len(CHARACTER_CLASSES) + 1)
        )
        fallback_counts = F.array(
            whitespace, F.lit(0), uppercase, a_to_z + other_letters, *rest
        )
        class_counts = F.when(reference["lang"].isNull(), fallback_counts).otherwise(
            metrics["classes"]
        )
        distribution = let(
            n_chars,
            lambda length: F.transform(class_counts, lambda count: count / length),
        )
        return jensen_shannon_distance(distribution, reference["characters"])

    def word_distance(reference: Column) -> Column:
        matches = metrics["common"]
        word_freqs = F.transform(
            reference["words"],
            lambda word: (F.size(matches) - F.size(F.array_remove(matches, word)))
            / n_words,
        )
        distribution = let(
            word_freqs, lambda freqs: F.array_append(freqs, 1 - total(freqs, "double"))
        )
        return F.when(
            F.size(reference["words"]) > 0,
            jensen_shannon_distance(distribution, reference["word_shares"]),
        )

    def min_distance(distance_fn, is_long_enough: Column) -> Column:
        return F.when(
            is_long_enough, F.array_min(F.transform(metrics["references"], distance_fn))
        )

    distances_expr = F.struct(
        min_distance(
            character_distance, n_chars >= max(thresholds.characters_needed, 1)
        ).alias("characters"),
        min_distance(word_distance, n_words >= max(thresholds.words_needed, 1)).alias(
            "words"
        ),
    )
    base_failed = (n_words < thresholds.min_words) | (
        100 * metrics["n_repeat_words"] > thresholds.max_repeated_percent * n_words
    )

    def build_result(distances: Column) -> Column:
        distance_failed = _exceeds_threshold(
            distances["characters"], thresholds.max_character_distance, n_chars
        ) | _exceeds_threshold(
            distances["words"], thresholds.max_word_distance, n_words
        )
        return F.struct(
            n_words.alias("n_words"),
            (n_chars - metrics["classes"][0]).alias("word_chars"),
            *(
                metrics[name].alias(name)
                for name in ("n_symbols", "n_dup_lines", "n_repeat_words")
            ),
            base_failed.alias("base_failed"),
            (~base_failed & ~distance_failed).alias("kept"),
            distances["characters"].alias("character_distance"),
            distances["words"].alias("word_distance"),
        )

    return let(distances_expr, build_result)


def _exceeds_threshold(
    distance: Column, threshold: float, sample_size: Column
) -> Column:
    """Check whether ``distance`` exceeds ``threshold`` after allowing for sampling noise.

    Sampling alone adds about ``(bins - 1) / (5.5 n)`` to the squared distance, or roughly 3 / n here.
    """
    return F.when(distance.isNull(), False).otherwise(
        distance * distance > threshold**2 + 3 / sample_size
    )


def _primary_language_tag(lang: str) -> Column:
    return F.lower(F.regexp_extract(field(lang).cast("string"), r"^\s*([^\s_-]*)", 1))


def _references_literal(
    references: Sequence[tuple[str | None, LanguageReference]],
) -> Column:
    rows = [
        {
            "lang": lang,
            "characters": [percent / sum(ref.characters) for percent in ref.characters],
            "words": list(ref.words),
            "word_shares": [
                percent / 100
                for percent in (*ref.words.values(), 100 - sum(ref.words.values()))
            ],
        }
        for lang, ref in references
    ]
    schema = "lang string, characters array<double>, words array<string>, word_shares array<double>"
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")


def _count_character_classes(content: Column, words: Column) -> Column:
    """Count the characters in each class by stripping one class at a time.

    Whitespace and a-z are stripped first, in long runs, which leaves little text for the remaining passes.
    """

    def count_classes(remaining: Column, classes: Sequence[str]) -> Column:
        if not classes:
            return F.array(F.length(remaining))
        return let(
            F.regexp_replace(remaining, f"[{classes[0]}]+", ""),
            lambda stripped: F.array_prepend(
                count_classes(stripped, classes[1:]),
                F.length(remaining) - F.length(stripped),
            ),
        )

    whitespace, lowercase, *other_classes = CHARACTER_CLASSES.values()
    n_word_chars = F.length(F.array_join(words, ""))
    return let(
        F.regexp_replace(content, f"[{whitespace}{lowercase}]+", ""),
        lambda remaining: F.concat(
            F.array(
                F.length(content) - n_word_chars, n_word_chars - F.length(remaining)
            ),
            count_classes(remaining, other_classes),
        ),
    )


def _filter_matching_words(words: Column, vocab: Sequence[str]) -> Column:
    candidates = F.filter(
        words,
        lambda word: F.octet_length(word)
        <= max((len(term.encode()) for term in vocab), default=0),
    )
    return F.filter(
        F.transform(candidates, lambda word: F.lower(word)),
        lambda word: word.isin(list(vocab)),
    )


def _count_duplicate_lines(content: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(content, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_duplicate_ngram_words(words: Column, n: int) -> Column:
    """Count the words covered by n-grams that occur more than once. N-grams are compared by a 64-bit hash."""

    def find_duplicate_starts(ngrams: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                ngrams, lambda key, pos: F.struct(key.alias("key"), pos.alias("at"))
            )
        )
        return let(
            sorted_ngrams,
            lambda entries: F.filter(
                entries,
                lambda x, i: (x["key"] == F.get(entries, i - 1)["key"])
                | (x["key"] == F.get(entries, i + 1)["key"]),
            )["at"],
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(n))
            )
        )

    def count_repeated_words(ngrams: Column) -> Column:
        all_unique = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_unique, 0).otherwise(
            let(F.sort_array(find_duplicate_starts(ngrams)), count_covered_words)
        )

    def hash_ngrams(word_hashes: Column) -> Column:
        starts = index_range(F.size(word_hashes) - n + 1)
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(word_hashes[start + offset] for offset in range(n))
            ),
        )

    return let(
        let(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams),
        count_repeated_words,
    )
