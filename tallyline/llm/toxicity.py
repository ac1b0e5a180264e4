"""Detect toxic passages as maximal-scoring segments of token log-odds.

Log-odds for each word and stem are estimated from labelled documents under a mixture of Dirichlet
priors. The few features that strongly indicate toxicity are called markers; all other tokens share
one small negative score. A linear scan finds a text's maximal-scoring segments, an extreme value
distribution fitted to clean documents gives their significance for that text length, and logistic
calibration maps the combined significance to a score. A short insult is therefore still detected
in a long text, while length alone does not raise the score.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.arrays import mix64, offsets_to_row_indices, mark_run_starts
from tallyline.llm.documents import ROW_KEY, select_keyed_texts, sanitize_text
from tallyline.llm.segments import ExtremeValueDistribution, find_maximal_segments
from tallyline.llm.tasks import (
    with_kernel_columns,
    map_slices,
    checkpoint_and_clean_shuffle,
    sum_column,
)
from tallyline.llm.words import split_normalized_words, shingles
from tallyline.stats.joins import broadcast_if_small, lookup_join

STEM_LENGTHS = range(3, 8)
# Words are truncated to this many characters to bound the model size.
MAX_WORD_LENGTH = 40
# Priors: one feature in 10,000 is a marker, but most words that share a marker's stem are markers.
# Documents containing a marker are mostly toxic.
MARKER_ODDS = 1e-4
RELATIVE_ODDS = 10.0
MARKER_PRIOR = (2.0, 0.5)
# The prior for neutral features is centred on the base rate, with this document pseudocount.
NEUTRAL_STRENGTH = 50.0
MIN_LOG_ODDS = 1.0
# Documents that share most of their MinHashes, computed over short shingles, are near duplicates.
NUM_MINHASHES = 15
MINHASH_SHINGLE_WORDS = 3
CALIBRATION_BINS_PER_UNIT = 100
DEFAULT_CALIBRATION_CURVE = np.array([-3.0, 2.0])
CALIBRATION_PRIOR_STRENGTH = 0.05

SEGMENTS_SCHEMA = (
    "n_tokens long, passages array<struct<start: long, end: long, log_odds: double>>"
)


class Lexicon(NamedTuple):
    """Features and their weighted document frequencies in the toxic and clean classes."""

    features: pa.Array
    toxic: np.ndarray
    clean: np.ndarray
    base_rate: float
    drift: float


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    chance: ExtremeValueDistribution
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_markers: int = 200_000
) -> ToxicityModel:
    """Fit a toxicity model on all documents in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Features come from the text only. Exact and near duplicates share the weight of one example, so
    a heavily duplicated document does not turn its words into markers. The model is broadcast, so
    it is limited to the ``max_markers`` most frequent markers, plus at most as many other words
    that share their stems.

    Null labels and ids are ignored, and an id is toxic if any of its labels is toxic. Without toxic
    examples there are no markers, and every text gets the same low score.
    """
    examples = _downweight_near_duplicates(_join_labels(docs, labels))
    toxic_weight, total_weight = examples.selectExpr(
        "sum(weight * toxic)", "sum(weight)"
    ).first()
    lexicon = _fit_lexicon(
        examples, ((toxic_weight or 0) + 1) / ((total_weight or 0) + 2), max_markers
    )

    # Use leave-one-out scoring so that training examples behave like unseen documents.
    inputs = [F.col("text"), F.col("toxic"), F.col("weight")]
    segments_df = with_kernel_columns(
        examples,
        inputs,
        partial(_find_segments_leave_one_out, lexicon),
        SEGMENTS_SCHEMA,
    )
    segments_df = checkpoint_and_clean_shuffle(
        segments_df.select("toxic", "weight", "n_tokens", "passages.log_odds")
    )
    null_dist = _fit_null_distribution(segments_df.filter("toxic = 0"))
    return ToxicityModel(
        lexicon, null_dist, *_fit_calibration_curve(segments_df, null_dist)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_e_value: float = 0.05
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, ``n_tokens`` and the significant ``passages``.

    Each passage has a ``start`` and exclusive ``end`` in tokens (runs of letters and digits), its
    ``log_odds``, and an ``e_value`` of at most ``max_e_value``. The E-value is the expected number
    of passages scoring at least as high in a clean text of the same length.

    Null texts, empty texts and texts without a marker get the lowest score. Identical texts get
    identical scores, regardless of length. Other columns are preserved and never read.
    """
    segments_df = with_kernel_columns(
        docs, [sanitize_text()], partial(_find_segments, model.lexicon), SEGMENTS_SCHEMA
    )
    n_tokens = F.col("n_tokens")

    def with_e_value(passage: Column) -> Column:
        neg_log_e = model.chance.surprise(passage["log_odds"], n_tokens)
        return passage.withField("e_value", F.exp(-neg_log_e))

    log_evidence = F.log1p(model.chance.evidence(F.col("passages.log_odds"), n_tokens))
    passages = F.transform("passages", with_e_value)
    return segments_df.withColumns(
        {
            "passages": F.filter(
                passages, lambda passage: passage["e_value"] <= max_e_value
            ),
            "score": 1 / (1 + F.exp(-model.intercept - model.slope * log_evidence)),
        }
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    scored_df = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored_df.filter(F.col("score") < threshold).select("row.*")


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    doc_labels = labels.selectExpr("doc_id", "CAST(toxic AS int) > 0 AS toxic").dropna()
    doc_labels = checkpoint_and_clean_shuffle(
        doc_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    joined_df = docs.select("doc_id", "text").join(
        broadcast_if_small(doc_labels, doc_labels.count()), "doc_id"
    )
    return checkpoint_and_clean_shuffle(select_keyed_texts(joined_df, "toxic"))


def _downweight_near_duplicates(examples: DataFrame) -> DataFrame:
    """Weight each example by the inverse of its median MinHash bucket size."""
    hashed_df = with_kernel_columns(
        examples, [F.col("text")], _compute_minhash_keys, "keys array<long>"
    )
    keys = checkpoint_and_clean_shuffle(
        hashed_df.select(
            F.xxhash64(*ROW_KEY).alias("row"), F.explode("keys").alias("key")
        )
    )
    key_counts = (
        keys.groupBy("key").agg(F.count("*").alias("n_lines")).filter("n_lines > 1")
    )
    joined_df = lookup_join(
        keys,
        checkpoint_and_clean_shuffle(key_counts.selectExpr("*", "n_lines AS n")),
        "key",
    )
    # Deduplicate first so that each median aggregates at most one row's hashes.
    cluster_sizes = (
        joined_df.distinct()
        .groupBy("row")
        .agg(F.expr("median(coalesce(n, 1)) AS size"))
    )
    near_duplicates = checkpoint_and_clean_shuffle(cluster_sizes.filter("size > 1"))
    return (
        examples.withColumn("row", F.xxhash64(*ROW_KEY))
        .join(
            broadcast_if_small(near_duplicates, near_duplicates.count()), "row", "left"
        )
        .selectExpr("text", "toxic", "1 / coalesce(size, 1) AS weight")
    )


def _compute_minhash_keys(texts: pa.Array) -> list[pa.Array]:
    hashes, offsets = shingles(split_normalized_words(texts), MINHASH_SHINGLE_WORDS)
    has_shingles = np.diff(offsets) > 0
    keys = np.zeros((len(texts), NUM_MINHASHES), np.uint64)
    for column in keys.T:
        hashes = mix64(hashes)
        column[has_shingles] = np.minimum.reduceat(hashes, offsets[:-1][has_shingles])
    return [
        pa.FixedSizeListArray.from_arrays(keys.ravel().view(np.int64), NUM_MINHASHES)
    ]


def _extract_features(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the truncated words, followed by one array of stems per stem length.

    Stems end in a hyphen, and are null where the word is too short.
    """
    lengths = pc.utf8_length(vocabulary)
    stems = [
        pc.if_else(
            pc.greater(lengths, n),
            pc.utf8_replace_slice(vocabulary, n, 2**31, "-"),
            None,
        )
        for n in STEM_LENGTHS
    ]
    return [pc.utf8_slice_codeunits(vocabulary, 0, MAX_WORD_LENGTH), *stems]


def _count_features(texts: pa.Array, toxic: pa.Array, weights: pa.Array) -> list:
    """Return each feature's weighted toxic and clean document counts and toxic term frequency.

    A final row with a null feature holds the weighted token count of all toxic documents.
    """
    words = split_normalized_words(texts)
    rows = offsets_to_row_indices(words.offsets)
    toxic_weights = weights.to_numpy() * toxic.to_numpy()
    clean_weights = weights.to_numpy() - toxic_weights
    names, counts = [], []
    for features in _extract_features(words.vocabulary):
        encoded = features.dictionary_encode()
        feature_ids = encoded.indices.fill_null(-1).to_numpy()[words.ids]
        occurrences = np.sort((rows << 32 | feature_ids)[feature_ids >= 0])
        doc_features = occurrences[mark_run_starts(occurrences)]
        names.append(encoded.dictionary)
        count_inputs = (
            (doc_features, toxic_weights),
            (doc_features, clean_weights),
            (occurrences, toxic_weights),
        )
        n = len(encoded.dictionary)
        counts.append(
            [
                np.bincount(keys & 0xFFFFFFFF, doc_weights[keys >> 32], n)
                for keys, doc_weights in count_inputs
            ]
        )
    names.append(pa.nulls(1, names[0].type))
    counts.append([[0.0], [0.0], [toxic_weights[rows].sum()]])
    return [pa.concat_arrays(names), *map(np.concatenate, zip(*counts))]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma with Stirling's series after four recurrence steps.

    Accurate to seven decimal places for x > 0.
    """
    z = x + 4
    series = (
        (z - 0.5) * np.log(z)
        - z
        + math.log(math.tau) / 2
        + 1 / (12 * z)
        - 1 / (360 * z**3)
    )
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3))


def compute_marker_probability(
    toxic: np.ndarray, clean: np.ndarray, base_rate: float, prior_odds: float
) -> np.ndarray:
    """Return the posterior probability that each feature is a marker, given its class counts.

    Markers and neutral features each have a Dirichlet prior on their class proportions.
    """

    def log_beta(a, b):
        return _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)

    def log_marginal(a: float, b: float) -> np.ndarray:
        return log_beta(toxic + a, clean + b) - log_beta(a, b)

    log_neutral = log_marginal(
        NEUTRAL_STRENGTH * base_rate, NEUTRAL_STRENGTH * (1 - base_rate)
    )
    return np.exp(
        -np.logaddexp(
            0, log_neutral - log_marginal(*MARKER_PRIOR) - math.log(prior_odds)
        )
    )


def log_odds(toxic: np.ndarray, clean: np.ndarray, base_rate: float) -> np.ndarray:
    """Return each feature's expected increase in toxicity log-odds, given its class counts."""
    odds = (toxic + MARKER_PRIOR[0]) / (clean + MARKER_PRIOR[1])
    marker_prob = compute_marker_probability(toxic, clean, base_rate, MARKER_ODDS)
    return marker_prob * np.log(odds * (1 - base_rate) / base_rate)


def _fit_lexicon(examples: DataFrame, base_rate: float, max_markers: int) -> Lexicon:
    count_cols = ("toxic", "clean", "uses")
    schema = "feature string, toxic double, clean double, uses double"
    counts = map_slices(examples, _count_features, schema).groupBy("feature")
    counts = checkpoint_and_clean_shuffle(
        counts.agg(*[F.round(F.sum(name), 6).alias(name) for name in count_cols])
    )

    def collect_top_features(
        df: DataFrame, predicate: Callable[..., np.ndarray]
    ) -> pa.Table:
        def filter_slice(*columns: pa.Array) -> list[pa.Array]:
            indices = np.flatnonzero(predicate(*columns))
            return [column.take(indices) for column in columns]

        filtered_df = map_slices(df.filter("feature IS NOT NULL"), filter_slice, schema)
        return (
            filtered_df.orderBy(F.expr("-toxic - clean"), "feature")
            .limit(max_markers)
            .toArrow()
        )

    def is_marker(_features, toxic: pa.Array, clean: pa.Array, _uses) -> np.ndarray:
        # Leave-one-out calibration also needs features that become markers with one example held out.
        clean_loo = np.maximum(clean.to_numpy() - 1, 0)
        return log_odds(toxic.to_numpy(), clean_loo, base_rate) >= MIN_LOG_ODDS

    def shares_marker_stem(features: pa.Array, *_) -> np.ndarray:
        is_match = _lookup_feature_indices(marker_names, features) >= 0
        return ~is_match[:, 0] & is_match.any(axis=1)

    markers = collect_top_features(counts.filter("toxic > 0"), is_marker)
    marker_names = markers["feature"].combine_chunks()
    related_words = collect_top_features(
        counts.filter("clean > 0 AND feature NOT LIKE '%-'"), shares_marker_stem
    )
    features, toxic, clean, _ = pa.concat_tables([markers, related_words]).columns

    # Non-marker tokens are rarer in toxic texts than in clean ones, by the markers' share of tokens.
    marker_words = markers.filter(pc.invert(pc.ends_with(marker_names, "-")))
    n_toxic_tokens = sum_column(counts.filter("feature IS NULL"), F.col("uses"))
    drift = -math.log1p(
        -(marker_words["uses"].to_numpy().sum() + 1) / (n_toxic_tokens + 2)
    )
    return Lexicon(
        features.combine_chunks(), toxic.to_numpy(), clean.to_numpy(), base_rate, drift
    )


def _lookup_feature_indices(features: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return a (word, feature type) matrix of indices into ``features``, with -1 for no match."""
    indices = pc.index_in(pa.concat_arrays(_extract_features(vocabulary)), features)
    return indices.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1).T


def _find_segments(lexicon: Lexicon, texts: pa.Array) -> tuple[np.ndarray, list[list]]:
    zeros = pa.array(np.zeros(len(texts)))
    return _find_segments_leave_one_out(lexicon, texts, zeros, zeros)


def _find_segments_leave_one_out(
    lexicon: Lexicon, texts: pa.Array, toxic: pa.Array, weights: pa.Array
) -> tuple[np.ndarray, list[list]]:
    """Find the segments of each text, with its own weight subtracted from the lexicon counts.

    A token gets the higher of its word score and its best stem score. The stem score is scaled by
    the probability that the word is a marker, which discounts words known to be harmless.
    """
    words = split_normalized_words(texts)
    feature_ids = _lookup_feature_indices(lexicon.features, words.vocabulary)
    positions = np.flatnonzero((feature_ids >= 0).any(axis=1)[words.ids])
    feature_ids = feature_ids[words.ids[positions]]
    match_offsets = positions.searchsorted(words.offsets)
    rows = offsets_to_row_indices(match_offsets)[:, None]
    weight = weights.to_numpy()[rows]
    is_toxic = toxic.to_numpy()[rows]
    toxic_loo = np.maximum(lexicon.toxic[feature_ids] - weight * is_toxic, 0) * (
        feature_ids >= 0
    )
    clean_loo = np.maximum(lexicon.clean[feature_ids] - weight * (1 - is_toxic), 0) * (
        feature_ids >= 0
    )
    word_scores, *stem_scores = log_odds(toxic_loo, clean_loo, lexicon.base_rate).T
    marker_prob = compute_marker_probability(
        toxic_loo[:, 0], clean_loo[:, 0], lexicon.base_rate, RELATIVE_ODDS
    )
    scores = np.maximum(word_scores, marker_prob * np.max(stem_scores, axis=0))

    passages = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(np.diff(match_offsets)):
        word_scores = slice(
            match_offsets[row], match_offsets[row + 1]
        )  # This text's range in `scores`
        candidates = zip(
            (positions[word_scores] - words.offsets[row]).tolist(),
            scores[word_scores].tolist(),
        )
        marker_scores = [
            (position, score) for position, score in candidates if score >= MIN_LOG_ODDS
        ]
        passages[row] = find_maximal_segments(marker_scores, lexicon.drift)
    return np.diff(words.offsets), passages


def _fit_null_distribution(clean_df: DataFrame) -> ExtremeValueDistribution:
    """Fit the null distribution to clean examples by maximum likelihood.

    The fit is smoothed with one pseudo-segment of decay 1, the value expected for true log-odds.
    """
    excess = F.aggregate(
        "log_odds", F.lit(0.0), lambda acc, score: acc + score - MIN_LOG_ODDS
    )
    metrics = F.size("log_odds"), excess, F.col("n_tokens")
    sums = clean_df.agg(
        *[F.round(F.sum(F.col("weight") * metric), 6) for metric in metrics]
    ).first()
    n_segments, total_excess, n_tokens = (1 + (value or 0) for value in sums)
    return ExtremeValueDistribution(
        n_segments / n_tokens, n_segments / total_excess, MIN_LOG_ODDS
    )


def _fit_calibration_curve(
    segments_df: DataFrame, null_dist: ExtremeValueDistribution
) -> tuple[float, float]:
    """Fit a logistic regression on the log evidence, using a histogram of all examples.

    One clean pseudo-example with zero evidence keeps a model trained on very few labels from
    flagging every document.
    """
    log_evidence = F.log1p(null_dist.evidence(F.col("log_odds"), F.col("n_tokens")))
    bins = F.round(log_evidence * CALIBRATION_BINS_PER_UNIT) / CALIBRATION_BINS_PER_UNIT
    sums = F.expr("round(sum(weight * toxic), 6)"), F.expr("round(sum(weight), 6)")
    histogram = sorted(segments_df.groupBy(bins).agg(*sums).collect())
    x, toxic, total = np.array([(0, 0, 1), *histogram], float).T
    design = np.column_stack([np.ones(len(x)), x])
    coefs = DEFAULT_CALIBRATION_CURVE
    for _ in range(200):
        p = np.exp(-np.logaddexp(0, -design @ coefs))
        gradient = design.T @ (toxic - total * p) + CALIBRATION_PRIOR_STRENGTH * (
            DEFAULT_CALIBRATION_CURVE - coefs
        )
        hessian = design.T * (
            total * p * (1 - p)
        ) @ design + CALIBRATION_PRIOR_STRENGTH * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs + step / max(1, 4 * np.abs(step).max())
    return float(coefs[0]), max(float(coefs[1]), 0.0)
