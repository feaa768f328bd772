"""Five-stage pipeline that turns raw documents into a tokenised training mixture.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.llm import bpe, exact_dedup, language_id, mixing, near_dedup
from planledger.llm.corpus import text_or_empty
from planledger.llm.queries import SOURCE_WEIGHTS, TRAINING_MIXTURE, read_table
from planledger.runtime import new_temp_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain no letters or match none of the corpus's labelled languages."""
    return language_id.filter_by_language(docs, language_id.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source's share of the word count matches its weight."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), TRAINING_MIXTURE
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and flag whether its token IDs decode back to the original text."""
    hashed = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        F.sha2(text_or_empty(), 256).alias("text_sha256"),
    )
    passthrough_cols = ("doc_id", "lang", "source", "text_sha256")
    encoded = bpe.encode(
        hashed, bpe.Tokenizer.from_file(), keep=passthrough_cols, decode_again=True
    )
    return encoded.withColumn(
        "round_trip", F.sha2("decoded", 256) == F.col("text_sha256")
    ).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_to_weights),
    ("byte_pair_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    staging_dir = new_temp_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{staging_dir}/{name}")
    return docs
