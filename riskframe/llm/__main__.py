"""Run one of the ready-made corpus queries and store its result."""

import argparse

from riskframe.llm import queries
from riskframe.plans.catalog import get_output_param, discover_queries
from riskframe.session import build_session
from riskframe.sources.tables import write_parquet


def main(argv: list[str] | None = None) -> None:
    """Run the query specified on the command line."""
    available_queries = discover_queries(queries)
    parser = argparse.ArgumentParser(
        prog="python -m riskframe.llm", description=__doc__
    )
    parser.add_argument("query", choices=available_queries)
    parser.add_argument(
        "--data", required=True, help="folder of the tables, one NAME.parquet each"
    )
    parser.add_argument("--output", required=True, help="where to write the result")
    parser.add_argument(
        "--keep", help="where to keep the model, token cache or token store"
    )
    args = parser.parse_args(argv)
    query = available_queries[args.query]
    if args.keep and not get_output_param(query):
        parser.error(f"{args.query} has nothing to keep beside its result")
    query_kwargs = {get_output_param(query): args.keep} if args.keep else {}
    write_parquet(
        query(build_session(args.query), args.data, **query_kwargs), args.output
    )


if __name__ == "__main__":
    main()
