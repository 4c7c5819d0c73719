"""Run a corpus query on a directory of tables and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from keycadence.llm.queries import QUERIES
from keycadence.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(prog="keycadence.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("tables", help="folder with input tables as NAME.parquet")
    parser.add_argument("output", help="new folder to write to")
    args = parser.parse_args(argv)
    queries_by_name[args.name](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
