"""Mixing a corpus to target weights when its documents belong to domains only in part. Built-in expressions only.

A classifier gives each document a posterior over the domains. Sampled at rate ``r``, a document of ``t`` tokens is
expected to bring ``r * t * posterior[d]`` tokens to domain ``d``. The rates are fitted so that these totals meet the
targets. Tokens are the words between white space.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    posexplode_outer,
    shiftrightunsigned,
    size,
    sqrt,
    when,
    xxhash64,
)

from emberline.llm.corpus import (
    broadcast_if_small,
    temp_column_name,
    sample_labelled_docs,
    text_hash,
    text_or_empty,
    join_document_records,
    split_on_whitespace,
)
from emberline.storage import materialize

_WORD_BUCKETS = 1 << 15
# The share of each domain's word distribution that is spread evenly over all buckets.
_SMOOTHING = 0.05


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words. ``weights`` has at most one row for each of 32,768 buckets."""

    domains: tuple[str, ...]
    priors: tuple[float, ...]
    weights: DataFrame


@dataclass(frozen=True)
class Mixture:
    """Fitted rates, with the tokens per domain that were asked for and that they are expected to give.

    ``rates`` has one row per document: ``doc_id``, ``text_hash``, ``n_rows`` (how often the corpus repeats it),
    ``n_tokens``, ``posteriors`` (in the order of ``target_tokens``), ``rate`` and the drawn number of ``copies``.
    """

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = 10_000,
) -> DomainClassifier:
    """Learn ``domains`` from at most ``max_examples`` rows of ``labels(doc_id, label)``.

    Other labels are ignored. A domain without examples is never predicted; with no examples at all, every domain is
    equally likely.
    """
    examples = materialize(
        sample_labelled_docs(
            docs, labels.filter(col("label").isin(*domains)), max_examples
        )
    )
    words = examples.select("label", split_on_whitespace(col("text")).alias("words"))
    seen = (
        words.groupBy("label")
        .agg(F.count("*").alias("examples"), F.sum(size("words")).alias("words"))
        .collect()
    )
    n_examples, n_words = (
        {row["label"]: row[name] for row in seen} for name in ("examples", "words")
    )

    def log_lift(domain: str) -> Column:
        """A bucket's log probability above that of a bucket which the domain never showed."""
        share = count_if(col("label") == domain) / max(1, n_words.get(domain, 0))
        return log1p(share * (1 - _SMOOTHING) * _WORD_BUCKETS / _SMOOTHING)

    buckets = (
        words.select("label", explode_outer("words").alias("word"))
        .dropna()
        .groupBy(_word_bucket().alias("bucket"))
    )
    weights = buckets.agg(
        *(
            log_lift(domain).alias(f"weight_{place}")
            for place, domain in enumerate(domains)
        )
    )
    counts = [n_examples.get(domain, 0) if seen else 1 for domain in domains]
    return DomainClassifier(
        tuple(domains),
        tuple(count / sum(counts) for count in counts),
        materialize(weights),
    )


def compute_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """``(doc_id, text_hash, n_rows, n_tokens, posteriors)`` for each document; repeated rows are one.

    Words are not independent, so their evidence is divided by the root of their number. A null or empty text has no
    tokens and keeps the priors.
    """
    places = range(len(classifier.domains))
    words = docs.select("doc_id", text_hash(), "text").select(
        "doc_id",
        "text_hash",
        posexplode_outer(split_on_whitespace(text_or_empty())).alias(
            "position", "word"
        ),
    )
    weighed = words.withColumn("bucket", _word_bucket()).join(
        broadcast(classifier.weights), "bucket", "left"
    )
    sums = weighed.groupBy("doc_id", "text_hash").agg(
        count_if(coalesce("position", lit(0)) == 0).alias("n_rows"),
        F.count("word").alias("words"),
        array(
            *(coalesce(F.sum(f"weight_{place}"), lit(0.0)) for place in places)
        ).alias("evidence"),
    )
    scale = sqrt(greatest(col("words").cast("double") * col("n_rows"), lit(1.0)))
    lead = [
        (col("evidence")[place] - array_max("evidence")) / scale for place in places
    ]
    odds = sums.withColumn(
        "odds",
        array(*(prior * exp(gap) for prior, gap in zip(classifier.priors, lead))),
    )
    total = sum(col("odds")[place] for place in places)
    posteriors = array(*(col("odds")[place] / total for place in places)).alias(
        "posteriors"
    )
    return odds.select(
        "doc_id",
        "text_hash",
        "n_rows",
        expr("words div n_rows").alias("n_tokens"),
        posteriors,
    )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
    max_steps: int = 50,
    tolerance: float = 1e-4,
) -> Mixture:
    """Rates from 0 to ``max_rate`` that give each domain its weight of ``budget`` times the corpus's tokens.

    Projected gradient descent minimises the squared misses, each divided by its domain's tokens in the corpus. It
    starts from equal rates and stops when no total changes by ``tolerance`` of the budget. A step is one aggregation
    that returns a number per domain. Targets out of reach end as near as the bounds allow, which
    ``expected_tokens`` shows. A domain without a weight has a target of zero.

    ``copies`` is the rate rounded up or down by a hash of id, text and ``seed``, so it is the same in every run.
    """
    if (
        set(weights) - set(classifier.domains)
        or min(weights.values()) < 0
        or not sum(weights.values())
    ):
        raise ValueError(
            "weights must name the classifier's domains, be nonnegative and not all be zero"
        )
    members = materialize(compute_domain_posteriors(docs, classifier))
    n_domains = len(classifier.domains)
    start = min(budget, max_rate)
    available = _expected_domain_tokens(members, lit(1.0), n_domains)
    wanted = budget * sum(available)
    targets = [
        wanted * weights.get(domain, 0) / sum(weights.values())
        for domain in classifier.domains
    ]

    steps: list[list[float]] = []
    totals = [start * tokens for tokens in available]
    for _ in range(max(1, max_steps)):
        # Scaled like this the curvature is at most one, so a whole step never overshoots.
        steps.append(
            [
                (aim - total) / mass if mass else 0.0
                for aim, total, mass in zip(targets, totals, available)
            ]
        )
        before, totals = totals, _expected_domain_tokens(
            members, _sampling_rate(start, steps, max_rate), n_domains
        )
        if (
            max(abs(new - old) for new, old in zip(totals, before))
            <= tolerance * wanted
        ):
            break

    draw = shiftrightunsigned(xxhash64("doc_id", "text_hash", lit(seed)), 32) / 2.0**32
    rates = members.withColumn("rate", _sampling_rate(start, steps, max_rate))
    rates = rates.withColumn("copies", floor(col("rate") + draw).cast("int"))
    return Mixture(
        rates,
        dict(zip(classifier.domains, targets)),
        dict(zip(classifier.domains, totals)),
    )


def resample(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Each row of ``docs`` as many times as the mixture drew it, with all its columns."""
    name = temp_column_name()
    copy = temp_column_name()
    changed = materialize(
        mixture.rates.filter("copies != 1").select("doc_id", "text_hash", "copies")
    )
    copies = array_repeat(lit(0), coalesce(col(name)["copies"], lit(1)))
    return (
        join_document_records(docs, broadcast_if_small(changed), name)
        .withColumn(copy, explode(copies))
        .drop(name, copy)
    )


def _word_bucket() -> Column:
    return when(col("word").isNotNull(), pmod(xxhash64("word"), lit(_WORD_BUCKETS)))


def _sampling_rate(start: float, steps: list[list[float]], max_rate: float) -> Column:
    """A document's rate after ``steps``. Replaying them from its posteriors saves rewriting a table at each step."""

    def descend(rate: Column, step: Column) -> Column:
        moved = rate + sum(
            col("posteriors")[place] * step[place] for place in range(len(steps[0]))
        )
        return least(greatest(moved, lit(0.0)), lit(float(max_rate)))

    return aggregate(lit(steps), lit(float(start)), descend)


def _expected_domain_tokens(
    members: DataFrame, rate: Column, n_domains: int
) -> list[float]:
    drawn = members.select(
        "posteriors", (rate * col("n_tokens") * col("n_rows")).alias("tokens")
    )
    totals = drawn.agg(
        *(F.sum(col("tokens") * col("posteriors")[place]) for place in range(n_domains))
    ).first()
    return [total or 0.0 for total in totals]
