"""Run a corpus query over a data folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from logweir.llm import queries
from logweir.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.simhash_groups,
        queries.bpe_round_trip,
        queries.line_dedup,
        queries.benchmark_contamination,
        queries.quality_verdicts,
        queries.language_model_scores,
        queries.substring_dedup,
        queries.balanced_shards,
        queries.toxicity_scores,
        queries.stored_token_ids,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m logweir.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="folder that holds the tables as <name>.parquet"
    )
    parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    args = parser.parse_args(argv)
    result = QUERIES[args.query](build_session(), args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
