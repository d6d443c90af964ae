"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "row key origin rank node a b component segment term trains weight bytes count hash start "
    "size taken shard slot score spans kept fingerprint digest _chunk _place odd.name"
).split()


def random_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    """Generate synthetic words with a skewed frequency distribution."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(num_words)]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows`, adding a column for every name that could cause a collision."""
    df = spark.createDataFrame(list(rows), schema)
    extra_columns = [
        lit("extra").alias(name) for name in CLASHING_NAMES if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sorted_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_python_udf(df: DataFrame) -> bool:
    return bool(re.search("EvalPython|InPandas|InArrow", physical_plan(df)))
