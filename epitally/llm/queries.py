"""Named corpus queries. Each takes a SparkSession and the corpus directory.

The directory contains the Parquet tables `documents` (`doc_id`, `text`, `source`), `labels`
(`doc_id`, `toxic`), `benchmark` (`item_id`, `text`) and `pages` (`page_id`, `url`, `html`).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from epitally.llm import (
    decontamination,
    mixing,
    near_duplicates,
    sharding,
    syncmers,
    toxicity,
    warc,
)
from epitally.llm.frames import stored
from epitally.llm.language_model import InterpolatedModel
from epitally.llm.minhash import MinHash
from epitally.llm.phrase_index import PhraseIndex
from epitally.storage import work_folder

FOLDS = 5
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, out of `FOLDS` folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mixture of the sources."""
    doc_metrics = table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        mixing.word_count().alias("size"),
        mixing.prose_quality().alias("quality"),
    )
    doc_metrics = stored(doc_metrics, "measured")
    weights = mixing.assign_cyclic_weights(doc_metrics, SOURCE_WEIGHTS)
    plan = mixing.Mixture(weights, col("size"), col("quality")).plan(doc_metrics)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after a new region adds one shard."""
    assignments = sharding.assign_shards(
        table(spark, data_dir, "documents").select(
            "doc_id",
            (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size"),
            crc32(coalesce("text", lit(""))).alias("text_crc32"),
        ),
        sharding.build_uniform_layout(SHARDS),
        ties=["text_crc32"],
    )
    grown_shard = sharding.shard_for_key(
        col("doc_id"), sharding.build_uniform_layout(SHARDS + 1)
    )
    strategy = lit("key").alias("law")
    columns = (
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard.alias("grown_shard"),
    )
    return assignments.select(*columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark passages, and from which items."""
    index = PhraseIndex.build(
        table(spark, data_dir, "documents"), work_folder(spark, "index")
    )
    matches = decontamination.find_benchmark_matches(
        index, table(spark, data_dir, "benchmark")
    )
    return decontamination.summarize_contamination(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, training on 80% of the labels."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    model = toxicity.fit(toxicity.with_labels(docs, labels.filter(~in_fold(0))))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    held_out = in_fold(0).alias("held_out")
    return toxicity.score(docs, model).select(
        "doc_id", held_out, "score", predicted, "spans"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 80% of the corpus."""
    model = InterpolatedModel.fit(
        table(spark, data_dir, "documents"), ~in_fold(1), order=3
    )
    return model.scores().select(
        "doc_id",
        (~col("trained_on")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.corpus.totals.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a word-bigram Jaccard similarity of at least 0.8."""
    docs = table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(docs, MinHash(shingle_words=2))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document using the closed syncmers among its word 5-grams."""
    docs = table(spark, data_dir, "documents")
    return syncmers.with_fingerprints(docs).select("doc_id", "fingerprint")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a dictionary-compressed WARC archive and read their records back."""
    archive_dir = work_folder(spark, "archive")
    warc.write_archive(table(spark, data_dir, "pages"), archive_dir)
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return warc.read_archive(spark, archive_dir).select(*columns)
