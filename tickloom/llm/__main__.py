"""Run a predefined corpus query: ``python -m tickloom.llm QUERY --data FOLDER``."""

import argparse
from collections.abc import Sequence

from tickloom.llm import queries
from tickloom.session import build_session

QUERIES = (
    queries.url_verdicts,
    queries.page_texts,
    queries.document_languages,
    queries.near_duplicate_classes,
    queries.benchmark_overlap,
    queries.personal_data,
    queries.document_probabilities,
    queries.nearest_vectors,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and either write the result to Parquet or display it."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="tickloom.llm")
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder of the corpus's tables")
    parser.add_argument(
        "--output", help="new folder for the result; without it, show some rows"
    )
    args = parser.parse_args(argv)
    result_df = queries_by_name[args.query](build_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
