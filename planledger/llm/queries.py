"""Query entry points that run each corpus operator over a full table, given a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.functions.evaluation import with_pushdown_barrier
from planledger.llm import (
    bpe,
    chat,
    exact_dedup,
    language_id,
    mixing,
    near_dedup,
    neighbours,
    pii,
    quality,
)
from planledger.llm.corpus import in_fold
from planledger.runtime import checkpoint
from planledger.sources.tables import table_path

SOURCE_WEIGHTS = (3, 1, 2)
TRAINING_MIXTURE = mixing.Mixture(budget=1.5, max_epochs=2)
MIN_QUALITY = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard similarity threshold of 0.8 on word bigrams."""
    config = near_dedup.SimilarityConfig(shingle_words=2, threshold=0.8)
    return near_dedup.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), config
    ).drop("row_key")


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations into training windows within a token budget, with token ids and loss masks."""
    turns = read_table(spark, data_dir, "conversations")
    tokenizer = bpe.Tokenizer.from_file()
    return chat.with_token_mask(chat.format_conversations(turns, tokenizer), tokenizer)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token ids and decoded bytes."""
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"),
        bpe.Tokenizer.from_file(),
        decode_again=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document to keep from that group."""
    return exact_dedup.exact_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).drop("n_chunks", "row_key")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents when fitting the prototypes."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 3)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mixture 1.5 times the corpus size, capped at two epochs."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.compute_repetitions(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), TRAINING_MIXTURE
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a hash of the email, IP, card and phone spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = ("email", "ip", "card", "phone")
    detections = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    return detections.select(
        "doc_id", with_pushdown_barrier(F.col("spans")).alias("found")
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using those labelled good as positives and holding out a fifth of the corpus."""
    features = checkpoint(
        quality.quality_features(read_table(spark, data_dir, "documents"))
    )
    is_held_out = in_fold(0, 5)
    unlabelled = features.filter(~is_held_out)
    trusted = unlabelled.join(
        read_table(spark, data_dir, "labels").filter("quality = 1"),
        "doc_id",
        "left_semi",
    )
    scored = quality.score_quality(
        features, quality.fit_quality_model(trusted, unlabelled)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 100 = 0")
    )
