"""Run a named query over a corpus folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from epitally.llm import queries
from epitally.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.toxicity_scores,
        queries.near_duplicate_groups,
        queries.document_fingerprints,
        queries.benchmark_contamination,
        queries.language_model_scores,
        queries.source_mix,
        queries.shard_manifest,
        queries.warc_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m epitally.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir", help="the corpus's folder")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"epitally {args.query}")
    QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
