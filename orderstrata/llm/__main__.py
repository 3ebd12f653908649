"""Command-line entry point that uses the corpus queries instead of the warehouse queries."""

from orderstrata.cli import main
from orderstrata.llm.queries import QUERIES

if __name__ == "__main__":
    main(queries=QUERIES)
