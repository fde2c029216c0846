"""Toxicity scoring with weak supervision.

Labelling functions are applied to the whole corpus. A label model estimates their reliability from joint vote counts
and converts votes to posterior labels. A sparse linear classifier over votes, words and stems is trained on those
labels and produces the scores. Gold labels are optional: they anchor the label model and supply additional lexicons.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    length,
    lit,
    log,
    try_divide,
    when,
)

from emberline.llm.arrays import to_list_array, chunk_slices, flatten_list_array
from emberline.llm.corpus import sample_labelled_docs, sample_by_lowest_hash, text_hash
from emberline.llm.label_model import LabelModel, fit_label_model
from emberline.llm.lasso import fit_lasso, logistic
from emberline.llm.voters import (
    DEFAULT_LABELLING_FUNCTIONS,
    STEM_WILDCARD,
    LabellingFunction,
    apply_labelling_functions,
    build_intensity_functions,
    encode_normalised_words,
)
from emberline.operators.routing import split_by_condition
from emberline.storage import materialize

# Fitting adds five more functions. The total bounds the number of vote patterns collected for the label model.
MAX_LABELLING_FUNCTIONS = 15
_MAX_TERMS = 300
_STEM_LENGTHS = range(3, 9)
# A term is discriminative if at least this fraction of its occurrences are in toxic texts.
_MIN_PRECISION = 0.7
# When counting terms, cap each text's total weight at that of a text with this many distinct words.
_FULL_WEIGHT_WORDS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """The labelling functions, their fitted label model, and the classifier's intercept and feature weights."""

    voters: tuple[LabellingFunction, ...]
    label_model: LabelModel
    intercept: float
    weights: dict[LabellingFunction, float]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return logistic(
            self.intercept
            + (
                _compute_votes(texts, list(self.weights)) * list(self.weights.values())
            ).sum(axis=1)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lfs: Sequence[LabellingFunction] = DEFAULT_LABELLING_FUNCTIONS,
    max_examples: int = 10_000,
) -> ToxicityModel:
    """Fit a toxicity model on a corpus and optional ``labels(doc_id, label)``, where 1 is toxic and 0 is clean.

    The label model uses every row. Lexicon mining and classifier training each use at most ``max_examples``
    documents. Null labels and other label values are ignored. A model fitted on an empty corpus flags nothing.
    """
    if len(lfs) > MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"give at most {MAX_LABELLING_FUNCTIONS} voters")
    if labels is None:
        labels = docs.select("doc_id", lit(0).alias("label")).limit(0)
    labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    lfs = (*lfs, *_mine_lexicons(sample_labelled_docs(docs, labels, max_examples)))
    lfs = (*lfs, *build_intensity_functions(lfs))

    votes_df = materialize(
        docs.select("doc_id", text_hash(), _vote_bitmask(lfs).alias("ballot"))
    )
    pattern_counts = votes_df.join(labels, "doc_id", "left").groupBy("ballot")
    pattern_counts = pattern_counts.agg(
        *(count_if(col("label").eqNullSafe(label)) for label in (0, 1, None))
    ).toArrow()
    patterns, clean_counts, toxic_counts, unlabelled_counts = (
        column.to_numpy() for column in pattern_counts.sort_by("ballot").columns
    )
    votes = _unpack_votes(patterns, len(lfs))
    has_lexicon_vote = votes[:, [bool(lf.terms) for lf in lfs]].any(axis=1)
    initial_posterior = np.where(
        has_lexicon_vote, 0.9, np.where(votes.any(axis=1), 0.2, 0.01)
    )
    label_model = fit_label_model(
        votes,
        unlabelled_counts,
        np.column_stack([clean_counts, toxic_counts]),
        initial_posterior,
    )

    @arrow_udf("double")
    def compute_posterior(bitmasks: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posterior(_unpack_votes(bitmasks.to_numpy(), len(lfs)))
        )

    examples_df = materialize(
        _training_sample(docs, votes_df, max_examples).withColumn(
            "label", compute_posterior("ballot")
        )
    )
    features = [
        *lfs,
        *(
            LabellingFunction(term, (term,), min_share=0.005)
            for term in _select_discriminative_terms(examples_df)
        ),
    ]
    return ToxicityModel(lfs, label_model, *_fit_linear(examples_df, features))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a column with the toxicity probability of each row's full text. Null text is scored as an empty string."""

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return docs.withColumn(output_col, predict_toxicity("text"))


def _compute_votes(texts: pa.Array, lfs: Sequence[LabellingFunction]) -> np.ndarray:
    votes = np.zeros((len(texts), len(lfs)), bool)
    for rows in chunk_slices(texts):
        votes[rows] = apply_labelling_functions(texts[rows], lfs)
    return votes


def _vote_bitmask(lfs: Sequence[LabellingFunction]) -> Column:
    """Return an expression that packs a text's votes into a bitmask, one bit per labelling function."""

    @arrow_udf("long")
    def pack_votes(texts: pa.Array) -> pa.Array:
        return pa.array(_compute_votes(texts, lfs) @ (1 << np.arange(len(lfs))))

    return pack_votes("text")


def _unpack_votes(bitmasks: np.ndarray, num_lfs: int) -> np.ndarray:
    return (bitmasks[:, None] >> np.arange(num_lfs) & 1).astype(bool)


def _mine_lexicons(labelled_df: DataFrame) -> list[LabellingFunction]:
    terms = _select_discriminative_terms(labelled_df)
    stems = tuple(term for term in terms if term.endswith(STEM_WILDCARD))
    return [
        LabellingFunction("mined_stems", stems),
        LabellingFunction(
            "mined_words", tuple(term for term in terms if term not in stems)
        ),
    ]


def _training_sample(
    docs: DataFrame, votes_df: DataFrame, max_examples: int
) -> DataFrame:
    """Return a stratified sample of distinct texts as ``(text, ballot, weight)``.

    Half of ``max_examples`` is reserved for texts with at least one vote, however rare they are.
    """
    distinct_df = materialize(votes_df.select("text_hash", "ballot").distinct())
    max_per_stratum = max(1, max_examples // 2)
    strata = split_by_condition(distinct_df, col("ballot") == 0)
    downsample_factors = [
        max(1.0, stratum.count() / max_per_stratum) for stratum in strata
    ]
    abstained_df, voted_df = (
        sample_by_lowest_hash(stratum, col("text_hash"), max_per_stratum).withColumn(
            "weight", lit(factor / min(downsample_factors))
        )
        for stratum, factor in zip(strata, downsample_factors)
    )
    sampled_df = docs.select("text", text_hash()).join(
        broadcast(abstained_df.union(voted_df)), "text_hash"
    )
    return sampled_df.dropDuplicates(["text_hash"])


def _fit_linear(
    examples_df: DataFrame, features: Sequence[LabellingFunction]
) -> tuple[float, dict[LabellingFunction, float]]:
    """Fit a lasso on ``examples_df(text, label, weight)`` and return its intercept and nonzero weights."""

    @arrow_udf("array<boolean>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _compute_votes(texts, features).ravel(), np.full(len(texts), len(features))
        )

    sample = examples_df.select(
        "text_hash", extract_features("text").alias("shown"), "label", "weight"
    ).toArrow()
    sample = sample.sort_by("text_hash")
    matrix = flatten_list_array(sample["shown"])[0].reshape(-1, len(features))
    penalty = 0.02 * math.sqrt(len(matrix))
    intercept, weights = fit_lasso(
        matrix,
        sample["label"].to_numpy(),
        penalty,
        sample["weight"].to_numpy(),
        prior=0.1,
    )
    return intercept, {
        feature: weight for feature, weight in zip(features, weights.tolist()) if weight
    }


def _select_discriminative_terms(examples_df: DataFrame) -> list[str]:
    """Select words and stems associated with toxicity in ``examples_df(text, label)`` using a likelihood-ratio test."""

    @arrow_udf("array<string>")
    def split_words(texts: pa.Array) -> pa.Array:
        word_lists = [pa.array([], pa.list_(pa.string()))]
        for rows in chunk_slices(texts):
            words, codes, word_counts = encode_normalised_words(texts[rows])
            word_lists.append(to_list_array(words.take(codes), word_counts))
        return pa.concat_arrays(word_lists)

    tokenized_df = examples_df.select(
        array_distinct(split_words("text")).alias("words"), "label", text_hash()
    )
    weight = _FULL_WEIGHT_WORDS / greatest(F.size("words"), lit(_FULL_WEIGHT_WORDS))
    toxic_hash = when(col("label") > 0.5, col("text_hash"))
    stat_cols = {
        "uses": weight,
        "toxic": weight * col("label"),
        "one_text": toxic_hash,
        "another_text": toxic_hash,
    }
    agg_exprs = [
        agg_func(name).alias(name)
        for agg_func, name in zip((F.sum, F.sum, F.min, F.max), stat_cols)
    ]
    occurrences_df = tokenized_df.withColumns(stat_cols).select(
        *stat_cols, explode_outer("words").alias("word")
    )
    word_stats_df = materialize(
        occurrences_df.dropna(subset="word").groupBy("word").agg(*agg_exprs)
    )
    vocab_size, base_rate = word_stats_df.agg(
        count("*"), try_divide(F.sum("toxic"), F.sum("uses"))
    ).first()
    if not vocab_size or not 0 < base_rate < 1:
        return []

    word = col("word")
    stems = [
        when(length(word) >= size, concat(word.substr(1, size), lit(STEM_WILDCARD)))
        for size in _STEM_LENGTHS
    ]
    term_stats_df = (
        word_stats_df.withColumn("term", explode(array_compact(array(word, *stems))))
        .groupBy("term")
        .agg(*agg_exprs)
    )
    precision = col("toxic") / col("uses")
    class_rates = ((precision, base_rate), (1 - precision, 1 - base_rate))
    log_likelihood_ratio = col("uses") * sum(
        observed * log(greatest(observed, lit(1e-12)) / expected)
        for observed, expected in class_rates
    )
    # Correct for multiple comparisons: the threshold grows with vocabulary size, so few terms pass by chance.
    significant_df = term_stats_df.filter(
        (log_likelihood_ratio > math.log(10 * vocab_size))
        & (precision >= max(_MIN_PRECISION, base_rate))
    )
    top_terms_df = (
        significant_df.filter("one_text != another_text")
        .orderBy(F.round(log_likelihood_ratio, 4).desc(), "term")
        .limit(_MAX_TERMS)
    )
    return _drop_redundant_terms(
        {row["term"]: row["toxic"] for row in top_terms_df.collect()}
    )


def _drop_redundant_terms(counts: dict[str, float]) -> list[str]:
    """Drop stems that add little coverage over a narrower term, then drop terms covered by a remaining stem."""
    candidates = [
        stem
        for stem in counts
        if not any(
            _stem_covers_term(stem, term) and counts[term] > 0.9 * counts[stem]
            for term in counts
        )
    ]
    return [
        term
        for term in candidates
        if not any(_stem_covers_term(stem, term) for stem in candidates)
    ]


def _stem_covers_term(stem: str, term: str) -> bool:
    return stem != term and stem.endswith(STEM_WILDCARD) and term.startswith(stem[:-1])
