"""A text quality classifier based on a small set of interpretable rules. Scoring runs entirely in the JVM."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    explode_outer,
    greatest,
    length,
    lit,
    log,
    octet_length,
    regexp_count,
    size,
    split,
    transform,
)

from emberline.llm.corpus import (
    temp_column_name,
    sample_labelled_docs,
    text_or_empty,
    split_on_whitespace,
)
from emberline.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble

# Character classes whose relative frequency in a text is used as a feature.
_CHARACTER_CLASSES = {
    "capital_share": r"\p{Lu}",
    "digit_share": "[0-9]",
    "stop_share": "[.,;:]",
    "exclamation_share": "[!?]",
    "symbol_share": "["
    + "".join(f"\\{char}" for char in string.punctuation if char not in ".,;:'\"()-?")
    + "]",
}


def with_statistics(docs: DataFrame, output_col: str = "statistics") -> DataFrame:
    """Add a struct column of language-independent statistics over the full text. Null text is treated as empty."""
    text = text_or_empty()
    tokenized = _with_struct_evaluated_once(
        docs,
        output_col,
        {"words": split_on_whitespace(text), "lines": split(text, "\n")},
    )
    words = col(output_col)["words"]
    lines = col(output_col)["lines"]
    counts = {
        "characters": length(text),
        "words": size(words),
        "distinct_words": size(array_distinct(words)),
        "lines": size(lines),
        "distinct_lines": size(array_distinct(lines)),
        "closed_lines": size(F.filter(lines, lambda line: line.endswith("."))),
        "longest_line": array_max(transform(lines, lambda line: octet_length(line))),
        **{
            feature: regexp_count(text, lit(pattern))
            for feature, pattern in _CHARACTER_CLASSES.items()
        },
    }
    counts_col = col(output_col)

    def ratio(numerator: str, denominator: str) -> Column:
        return counts_col[numerator] / greatest(counts_col[denominator], lit(1))

    features = {
        "n_words": counts_col["words"].cast("double"),
        "word_length": ratio("characters", "words"),
        "line_words": ratio("words", "lines"),
        "distinct_word_share": ratio("distinct_words", "words"),
        # Heaps' law exponent. Unlike the distinct word ratio, it barely decreases with text length.
        "vocabulary_growth": log(counts_col["distinct_words"] + 2)
        / log(counts_col["words"] + 2),
        "distinct_line_share": ratio("distinct_lines", "lines"),
        "closed_line_share": ratio("closed_lines", "lines"),
        "longest_line_share": ratio("longest_line", "characters"),
        **{feature: ratio(feature, "characters") for feature in _CHARACTER_CLASSES},
    }
    return _with_struct_evaluated_once(
        _with_struct_evaluated_once(tokenized, output_col, counts), output_col, features
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> RuleEnsemble:
    """Train on at most ``max_examples`` rows of ``labels(doc_id, label)``, where 1 is high quality and 0 is low.

    Other labels and nulls are ignored. With one class the model has no rules; with no examples every score is 0.5.
    """
    sample = sample_labelled_docs(
        docs, labels.filter(col("label").isin(0, 1)), max_examples
    )
    examples = with_statistics(sample).select("label", "statistics.*").toArrow()
    examples = examples.sort_by([(name, "ascending") for name in examples.column_names])
    features = {name: examples[name].to_numpy() for name in examples.column_names[1:]}
    return fit_rule_ensemble(features, examples["label"].to_numpy())


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a ``score`` column with the probability that the text is high quality. Null text is treated as empty."""
    features_col = temp_column_name()
    return (
        with_statistics(docs, features_col)
        .withColumn("score", model.score(col(features_col)))
        .drop(features_col)
    )


def _with_struct_evaluated_once(
    df: DataFrame, output_col: str, fields: dict[str, Column]
) -> DataFrame:
    """Add a struct via a generator so Catalyst does not inline its expressions into a later filter once per rule."""
    struct = F.struct(*(value.alias(key) for key, value in fields.items()))
    return df.withColumn(output_col, explode_outer(array(struct)))
