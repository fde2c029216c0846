"""Queries that run the corpus operators with production parameters on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from emberline.llm import (
    forest,
    jaccard,
    lines,
    maxscore,
    mixing,
    packing,
    personal_data,
    quality,
    sharding,
    toxicity,
)
from emberline.llm.corpus import configure_arrow_batch_size, text_or_empty
from emberline.llm.personal_patterns import KINDS
from emberline.llm.tokens import read_tokenizer
from emberline.storage import new_scratch_path

# Target fraction of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.185, "fr": 0.18, "es": 0.135}
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
SHARDS = 16


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fit_language_classifier(
    spark: SparkSession, data_dir: str
) -> mixing.DomainClassifier:
    """Train a language classifier on the documents that appear in the labels table."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labelled = docs.join(
        read_corpus_table(spark, data_dir, "labels").select("doc_id"), "doc_id", "semi"
    )
    labels = labelled.select("doc_id", col("lang").alias("label"))
    return mixing.fit_domain_classifier(docs, labels, list(LANGUAGE_WEIGHTS))


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, with its sampling rate and copy count for the target weights."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mixture = mixing.fit_mixture(
        docs, fit_language_classifier(spark, data_dir), LANGUAGE_WEIGHTS
    )
    posteriors = [
        col("posteriors")[i].alias(f"p_{language}")
        for i, language in enumerate(mixture.target_tokens)
    ]
    return mixture.rates.select("doc_id", "n_tokens", *posteriors, "rate", "copies")


def build_token_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into chunks of at most 2,048 token IDs."""
    return packing.tokenize_and_chunk(
        docs, read_tokenizer(TOKENIZER_FILE), END_OF_DOCUMENT, by_word=True
    )


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in the packed 2,048-token sequences, with a checksum of its token IDs."""
    return packing.pack(
        build_token_chunks(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the layout."""
    return build_packing_layout(read_corpus_table(spark, data_dir, "documents"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return jaccard.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def slot_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards balanced by byte size. ``slot`` is its position within the shard."""
    docs = read_corpus_table(spark, data_dir, "documents")
    slot_map = sharding.rebalance(
        docs, sharding.SlotMapStore(new_scratch_path(spark, "slot-maps")), SHARDS
    )
    checksum = crc32(text_or_empty().cast("binary"))
    records = sharding.assign_shards(docs, slot_map).select(
        "doc_id",
        sharding.record_size().alias("size"),
        checksum.alias("text_crc32"),
        "shard",
        "virtual_slot",
    )
    return sharding.with_shard_positions(records).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


LINE_DEDUP_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
  FROM lines),
judged AS (SELECT *, line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS goes FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return each document's line counts and cleaned text hash."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cleaned = lines.apply_bitmaps(docs, lines.build_keep_bitmaps(docs), counts=True)
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of regex-matched PII spans, plus the combined regex and tagger spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tagged = personal_data.find_personal_data(
        docs, personal_data.fit_tagger(personal_data.label_by_patterns(docs))
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    digest = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return tagged.select(
        "doc_id",
        *map(count_spans, KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the stored documents, holding out one fifth of the labels."""
    labels = _training_labels(spark, data_dir, "toxic", _in_fold(0, of=5))
    return toxicity.fit_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether its label was held out of training."""
    scored = toxicity.score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    return _predictions(scored, _in_fold(0, of=5))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = quality.fit_quality_model(
        docs, _training_labels(spark, data_dir, "quality", held_out)
    )
    return _predictions(quality.score_quality(docs, model), held_out)


def forest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours of each vector whose ID is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return forest.nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


MAXSCORE_SEARCH_SQL = """
WITH vectors AS (
  SELECT vec_id, list_transform(embedding, lambda part: floor(256 * part::DOUBLE)) AS weights FROM embeddings
  WHERE len(list_filter(embedding, lambda part: isfinite(part))) = len(embedding))
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.weights, other.weights)::BIGINT AS score
      FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id WHERE asked.vec_id % 50 = 0)
QUALIFY rank <= 5
"""


def maxscore_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 matches by integer inner product for each vector whose ID is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return maxscore.top_k(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold. A null ID belongs to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )


def _predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
