"""Five-stage pipeline that turns raw documents into sharded training data.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, from
which it may read labels or benchmark items. Its output is materialized to shared storage before
the next stage starts, so executor loss never triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from epitally.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from epitally.llm.frames import stored
from epitally.llm.queries import SHARDS, SOURCE_WEIGHTS, table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus's labelled documents.

    Null and empty texts are kept. Each row is scored on its own text, regardless of its id.
    """
    corpus = table(spark, sf_dir, "documents")
    labels = table(spark, sf_dir, "labels")
    return toxicity.drop_toxic(docs, toxicity.fit(toxicity.with_labels(corpus, labels)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Rows with no id or no words are kept, and a duplicate id is kept once.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Each row is checked on its own text, regardless of its id.
    """
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so each source has its target share of the word count.

    A document appears once for each time it is sampled. Null is treated as its own source.
    """
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.Mixture(weights, quality=mixing.prose_quality()).apply(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns. Rows with the same id, including null, share a shard."""
    return sharding.assign_shards(docs, sharding.build_uniform_layout(SHARDS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Extra columns are preserved; empty input gives empty output."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
