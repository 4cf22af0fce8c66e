"""Detect toxic passages and aggregate them into document-level toxicity scores.

1. Each token and stem is weighted by its log-odds of occurring in toxic versus clean texts, shrunk
   towards 0 by a Dirichlet prior. Those with large, statistically significant log-odds form the lexicon.
2. A linear scan finds all maximal scoring segments of a text. A small per-token penalty keeps
   segments local to the toxic terms, so a single insult in a long text is not averaged away.
3. An extreme value distribution fitted to segments in clean texts gives each passage's significance and
   their joint surprisal. Platt scaling converts that surprisal to a probability.

The distribution and calibration are fitted on leave-one-out scores, so training texts are scored like unseen ones.
Training aggregates over all labelled texts, and scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.schemas import field
from docferry.llm.arrays import split_text_batches
from docferry.llm.columns import text_or_empty, with_struct_fields
from docferry.llm.segments import (
    ExtremeValueDistribution,
    Segments,
    fit_extreme_value_distribution,
    find_maximal_segments,
)
from docferry.llm.tables import save, save_ranked
from docferry.llm.tokens import Tokens, find_tokens, compute_token_stats
from docferry.operators.distribute import repartition_to_cores
from docferry.operators.joins import (
    SIEVE_BITS,
    flag_bitmap_matches,
    prefilter_by_bitmap,
)

SLICE_BYTES, SLICE_ROWS = 1 << 19, 4_096
# Fixed-point scale for log-odds. Integer sums are exact, so scores do not depend on other texts in the batch.
SCALE = 4_096
# Row indices of Lexicon.weights: leave-one-out weights for clean and toxic training texts, full weights for unseen texts.
CLEAN, TOXIC, UNSEEN = 0, 1, 2
# Scores are capped here when fitting the null distribution, as a clean text scoring higher is probably mislabelled.
MAX_CHANCE_SCORE = 20.0
PASSAGES_SCHEMA = (
    "array<struct<start: long, end: long, log_odds: double, p_value: double>>"
)


@dataclass(frozen=True)
class Priors:
    """Smoothing, feature selection and scoring hyperparameters for the lexicon."""

    # Additive smoothing count per token, split between the two classes in proportion to their sizes.
    pseudo_count: float = 1.0
    # Minimum likelihood-ratio (G-test) statistic for a token; the default corresponds to p = 0.001.
    min_statistic: float = 10.83
    # Lower log-odds only reflect a slightly higher toxicity rate in some language or topic.
    min_log_odds: float = 1.5
    # Minimum fraction of the total toxic count per token. Bounds the lexicon at 1 / min_share entries.
    min_share: float = 1e-6
    # Penalty subtracted from every token's log-odds. A passage can span a gap of up to score / token_cost tokens.
    token_cost: float = 0.02


@dataclass(frozen=True)
class Lexicon:
    """Sorted ``hashes`` of the selected tokens and stems. The last ``weights`` column is for out-of-vocabulary terms."""

    hashes: np.ndarray
    weights: np.ndarray

    def segments(self, tokens: Tokens, weight_rows: np.ndarray) -> Segments:
        """Find the maximal segments of each text, scoring it with the ``weights`` row given by ``weight_rows``."""
        indices = np.searchsorted(self.hashes, tokens.hashes)
        indices[np.append(self.hashes, 0)[indices] != tokens.hashes] = len(self.hashes)
        scores = self.weights[
            np.repeat(weight_rows, np.diff(tokens.offsets)), indices
        ].max(axis=0)
        segments = find_maximal_segments(scores, tokens.offsets)
        return segments._replace(scores=segments.scores / SCALE)


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier that models a text's log-odds of being toxic as ``intercept + slope * log(1 + surprisal)``."""

    lexicon: Lexicon
    chance: ExtremeValueDistribution
    intercept: float
    slope: float

    def judge(self, texts: pa.Array, max_p_value: float) -> pa.StructArray:
        tokens = find_tokens(texts)
        segments = self.lexicon.segments(tokens, np.full(len(texts), UNSEEN))
        lengths = np.diff(tokens.offsets)
        surprisal = self.chance.surprise(segments.owners, segments.scores, lengths)
        p_values = -np.expm1(
            -np.exp(self.chance.log_expected(segments.scores, lengths[segments.owners]))
        )
        columns = (
            tokens.starts[segments.starts],
            tokens.ends[segments.stops - 1],
            segments.scores,
            p_values,
        )
        passages = pa.StructArray.from_arrays(
            columns, ["start", "end", "log_odds", "p_value"]
        )
        is_significant = p_values <= max_p_value
        passages_by_text = _to_list_array(
            passages.filter(is_significant), segments.owners[is_significant], len(texts)
        )
        scores = _sigmoid(self.intercept + self.slope * np.log1p(surprisal))
        return pa.StructArray.from_arrays(
            [scores, passages_by_text], ["score", "passages"]
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    priors: Priors = Priors(),
) -> ToxicityModel:
    """Train a model on the full text of every document in ``docs`` that is labelled 0 or 1 in ``labels``.

    Duplicate texts become one example, labelled by majority vote with ties counted as toxic. Invalid or null labels,
    labels without an id or a matching document, and all other columns are ignored. Null texts are treated as empty.
    With only one class, every text gets the same score; with no examples, that score is 0.5.

    The driver collects the lexicon, whose size is bounded by ``priors``, and two histograms of rounded scores.
    """
    doc_labels = labels.select(
        field(id).alias("id"), field(label).try_cast("double").alias("mark")
    )
    doc_labels = save(
        doc_labels.filter("mark IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("mark").alias("mark"))
    )
    # Labels grow with the corpus, so broadcast only a bitmap of their ids to filter unlabelled texts at scan time.
    bitmap_key = F.coalesce(
        F.col("id").cast("string").try_cast("long"), F.xxhash64("id")
    )
    texts = prefilter_by_bitmap(
        docs.select(field(id).alias("id"), text_or_empty(text).alias("text")),
        bitmap_key,
        doc_labels.select(bitmap_key),
    )
    examples = save(_deduplicate_examples(repartition_to_cores(texts), doc_labels))
    lexicon = _fit_lexicon(save(count_tokens(examples)), priors)
    scored_df = save(_score_leave_one_out(examples, lexicon))

    max_score = F.round(
        F.least(F.coalesce(F.array_max("scores"), F.lit(0.0)), F.lit(MAX_CHANCE_SCORE)),
        2,
    ).alias("best")
    maxima = (
        scored_df.filter(F.col("label") == CLEAN)
        .groupBy(max_score)
        .agg(F.count("*"), F.sum("n_tokens"))
    )
    null_distribution = fit_extreme_value_distribution(*_collect_sorted_columns(maxima))

    @F.arrow_udf("double")
    def compute_surprisal(scores: pa.Array, n_tokens: pa.Array) -> pa.Array:
        text_ids = np.repeat(np.arange(len(scores)), scores.value_lengths())
        return pa.array(
            null_distribution.surprise(
                text_ids, scores.flatten().to_numpy(), n_tokens.to_numpy()
            )
        )

    calibration_df = scored_df.select(
        F.round(F.log1p(compute_surprisal("scores", "n_tokens")), 2).alias("level"),
        "label",
    )
    coefs = fit_logistic(
        *_collect_sorted_columns(
            calibration_df.groupBy("level").agg(F.sum("label"), F.count("*"))
        )
    )
    return ToxicityModel(lexicon, null_distribution, *coefs)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", max_p_value: float = 0.01
) -> DataFrame:
    """Add ``score`` (toxicity probability) and toxic ``passages``, computed independently from each full text.

    Each passage has ``start`` and exclusive ``end`` offsets in code points, ``log_odds``, and a ``p_value``: the
    probability that a clean text of the same length has a passage scoring at least as high. All passages with
    ``p_value <= max_p_value`` are returned in order. Null or empty texts have no passages and get the lowest score.
    Identical texts get identical results. Input columns that share a name with an output column are overwritten,
    and all others are preserved. Empty input returns an empty DataFrame.
    """

    @F.arrow_udf(f"score double, passages {PASSAGES_SCHEMA}")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        batches = split_text_batches(
            [pa.record_batch({"text": texts})], SLICE_BYTES, SLICE_ROWS
        )
        return pa.concat_arrays(
            [model.judge(batch["text"], max_p_value) for batch in batches]
        )

    return with_struct_fields(docs, predict_toxicity(text_or_empty(text)))


def count_tokens(examples: DataFrame) -> DataFrame:
    """Return the ``toxic`` and ``clean`` document frequencies of each ``token`` (a token or stem hash).

    Counts are capped at the estimated number of distinct preceding tokens, so near-duplicates and shared passages
    do not inflate the counts of rare words. Counts are pre-aggregated map-side before the shuffle.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (CLEAN, TOXIC):
                for mini_batch in split_text_batches(
                    [batch.filter(batch["label"].to_numpy() == label)],
                    SLICE_BYTES,
                    SLICE_ROWS,
                ):
                    stats = compute_token_stats(find_tokens(mini_batch["text"]))
                    yield pa.record_batch(
                        [*stats, np.full(len(stats[0]), label)],
                        ["token", "n", "follows", "label"],
                    )

    def compute_capped_count(label: int) -> Column:
        has_label = F.col("label") == label
        unset_bits = 64 - F.bit_count(F.bit_or(F.when(has_label, F.col("follows"))))
        # The linear counting estimate is null for a saturated sketch, so no cap applies.
        n_predecessors = F.round(-64 * F.log(unset_bits / 64)).cast("long")
        return F.zeroifnull(
            F.least(F.sum(F.when(has_label, F.col("n"))), n_predecessors)
        )

    counts = examples.mapInArrow(
        compute_partial_counts, "token long, n long, follows long, label long"
    )
    return counts.groupBy("token").agg(
        compute_capped_count(TOXIC).alias("toxic"),
        compute_capped_count(CLEAN).alias("clean"),
    )


def fit_logistic(
    scores: np.ndarray, n_toxic: np.ndarray, n_texts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic intercept and non-negative slope using Newton's method on Platt's smoothed targets."""
    total_toxic = n_toxic.sum()
    total_clean = (n_texts - n_toxic).sum()
    targets = n_toxic * (total_toxic + 1) / (total_toxic + 2) + (n_texts - n_toxic) / (
        total_clean + 2
    )
    features = np.stack([np.ones_like(scores), scores], axis=1)
    baseline_coefs = np.array([np.log((total_toxic + 1) / (total_clean + 1)), 0])

    def log_loss(coefs: np.ndarray) -> float:
        return n_texts @ np.logaddexp(0, features @ coefs) - targets @ features @ coefs

    coefs = baseline_coefs
    for _ in range(50):
        probabilities = _sigmoid(features @ coefs)
        hessian = features.T * (
            n_texts * probabilities * (1 - probabilities)
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (targets - n_texts * probabilities)
        )
        coefs = min(
            (coefs + step / 2**halvings for halvings in range(30)), key=log_loss
        )
    intercept, slope = coefs if coefs[1] > 0 else baseline_coefs
    return float(intercept), float(slope)


def _deduplicate_examples(texts: DataFrame, doc_labels: DataFrame) -> DataFrame:
    """Deduplicate labelled documents by ``text`` and assign each ``label`` by majority vote.

    The join and aggregation use digests to avoid shuffling the materialized texts. Bitmap filters
    on ``rank`` then select one row per text and attach its label.
    """
    texts = save_ranked(texts.withColumn("digest", F.unhex(F.sha2("text", 256))))
    labelled_df = texts.select("id", "digest", "rank").join(
        doc_labels.hint("shuffle_hash"), "id"
    )
    votes = labelled_df.groupBy("digest").agg(
        F.min("rank").alias("rank"), (F.avg("mark") >= 0.5).alias("toxic")
    )
    representatives = save(votes.drop("digest"))
    # The bitmap has a fixed size and is exact only when every rank maps to a distinct bit.
    if texts.count() <= SIEVE_BITS:
        deduped_df = prefilter_by_bitmap(
            texts, F.col("rank"), representatives.select("rank")
        )
        deduped_df = flag_bitmap_matches(
            deduped_df,
            F.col("rank"),
            representatives.filter("toxic").select("rank"),
            "toxic",
        )
    else:
        deduped_df = texts.join(representatives.hint("shuffle_hash"), "rank")
    return deduped_df.select("text", F.col("toxic").cast("int").alias("label"))


def _fit_lexicon(counts: DataFrame, priors: Priors) -> Lexicon:
    n_toxic, n_clean = (
        total or 0 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    penalty = round(priors.token_cost * SCALE)
    if not n_toxic or not n_clean:
        return Lexicon(np.empty(0, np.int64), np.full((3, 1), -penalty, np.int32))
    class_shares = n_toxic / (n_toxic + n_clean), n_clean / (n_toxic + n_clean)

    def compute_weight(*class_counts: Column) -> Column:
        ratios = [
            count / share
            for count, share in zip(class_counts, class_shares, strict=True)
        ]
        terms = [
            F.when(n > 0, n * F.log(ratio / sum(class_counts)))
            for n, ratio in zip(class_counts, ratios, strict=True)
        ]
        log_odds = F.log(
            (ratios[0] + priors.pseudo_count) / (ratios[1] + priors.pseudo_count)
        )
        is_informative = (2 * sum(map(F.zeroifnull, terms)) >= priors.min_statistic) & (
            log_odds >= priors.min_log_odds
        )
        return F.when(is_informative, F.round(log_odds * SCALE).cast("int")).otherwise(
            0
        )

    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    weights_df = counts.filter(toxic_count >= priors.min_share * n_toxic).select(
        "token",
        compute_weight(toxic_count, F.greatest(clean_count - 1, F.lit(0))).alias(
            "clean"
        ),
        compute_weight(F.greatest(toxic_count - 1, F.lit(0)), clean_count).alias(
            "toxic"
        ),
        compute_weight(toxic_count, clean_count).alias("unseen"),
    )
    hashes, *weights = _collect_sorted_columns(weights_df.filter("clean > 0"))
    return Lexicon(hashes, np.pad(np.stack(weights), ((0, 0), (0, 1))) - penalty)


def _score_leave_one_out(examples: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute each example's segment ``scores`` using token counts from all other examples."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, SLICE_BYTES, SLICE_ROWS):
            tokens = find_tokens(batch["text"])
            segments = lexicon.segments(tokens, batch["label"].to_numpy())
            scores = _to_list_array(
                pa.array(segments.scores), segments.owners, len(batch)
            )
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "n_tokens": np.diff(tokens.offsets),
                    "scores": scores,
                }
            )

    return examples.mapInArrow(
        score_batches, "label int, n_tokens long, scores array<double>"
    )


def _to_list_array(
    values: pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def _collect_sorted_columns(small_df: DataFrame) -> list[np.ndarray]:
    table = small_df.toArrow()
    return [
        column.to_numpy() for column in table.sort_by(table.column_names[0]).columns
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
