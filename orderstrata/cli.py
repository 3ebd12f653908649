"""Command-line interface to list queries, run a query, or run a streaming warehouse job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from orderstrata.operators.changelog import ChangingTable
from orderstrata.queries.catalog import QUERIES
from orderstrata.schemas import ORDERS, SERVING_ORDERS, USERS, TableSpec
from orderstrata.session import build_session
from orderstrata.sources import broker
from orderstrata.sources.jdbc import JdbcTable
from orderstrata.sources.shop import Shop
from orderstrata.streaming.chains import MetricsChain, ServingChain, TopicServingChain
from orderstrata.streaming.job import StreamJob
from orderstrata.streaming.lake import LakeJob

Queries = Mapping[str, Callable[..., DataFrame]]

_TYPE_PARSERS = {
    str: str,
    int: int,
    float: float,
    bool: lambda text: bool(("false", "true").index(text.lower())),
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda days: timedelta(days=float(days)),
}


def _get_parameter_parsers(
    query: Callable[..., DataFrame],
) -> dict[str, Callable[[str], object]]:
    """Return a parser for each optional query parameter whose type can be parsed from a string."""
    optional_params = list(inspect.signature(query).parameters.values())[2:]
    param_types = {
        param.name: (get_args(param.annotation) or [param.annotation])[0]
        for param in optional_params
    }
    return {
        name: _TYPE_PARSERS[param_type]
        for name, param_type in param_types.items()
        if param_type in _TYPE_PARSERS
    }


def _parse_parameters(
    query: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    parsers = _get_parameter_parsers(query)
    values = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parsers:
            raise ValueError(
                f"{query.__name__} has no parameter {name!r}; it takes: {', '.join(parsers) or 'none'}"
            )
        try:
            values[name] = parsers[name](raw_value)
        except ValueError:
            raise ValueError(f"{raw_value!r} is no valid value for {name}") from None
    return values


def _build_argument_parser(queries: Queries) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderstrata", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="show every query with its parameters and purpose")

    run = commands.add_parser("run", help="run one query")
    run.add_argument("query", choices=queries, metavar="query")
    run.add_argument("data", help="folder of the input tables")
    run.add_argument(
        "parameters",
        nargs="*",
        metavar="name=value",
        help="times in ISO format, durations in days",
    )
    run.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; otherwise the first rows are shown",
    )

    follow = commands.add_parser(
        "follow", help="keep a warehouse running until it fails or is interrupted"
    )
    chains = follow.add_subparsers(dest="chain", required=True)
    serving = chains.add_parser(
        "serving", help="from snapshots and changes to the serving table"
    )
    topics = chains.add_parser("topics", help="from raw topics to the serving table")
    layered = chains.add_parser(
        "layered", help="from raw topics to summaries and metrics"
    )
    lake = chains.add_parser("lake", help="from snapshots and changes to the lake")
    for chain in (serving, topics, layered, lake):
        chain.add_argument(
            "data", help="folder of the input tables, to which new files may be added"
        )
        chain.add_argument("target", help="folder of the warehouse")
        chain.add_argument(
            "--interval", default="1 second", help="how often to look for new input"
        )
        chain.add_argument(
            "--once",
            action="store_true",
            help="end when the input that is there has been worked off",
        )
    for chain in (serving, topics, layered):
        chain.add_argument(
            "--fresh",
            action="store_true",
            help="begin a new run instead of resuming the last",
        )
        chain.add_argument(
            "--mirror-servers",
            help="Kafka servers that get each JSON layer as a topic of its name",
        )
    for chain in (topics, layered):
        chain.add_argument(
            "--servers",
            help="Kafka servers to read order_topic and user_topic from, instead of files",
        )
    for chain in (serving, topics):
        chain.add_argument(
            "--serve-url",
            help="JDBC URL of a database to serve into, instead of the target folder",
        )
        chain.add_argument(
            "--serve-table",
            default="serving_orders",
            help="the serving table in that database",
        )
        chain.add_argument(
            "--login",
            type=Path,
            help="JSON file of JDBC properties, such as user and password",
        )
    serving.add_argument(
        "--snapshot-url",
        help="JDBC URL of a database whose orders and users are the snapshots",
    )
    lake.add_argument(
        "--early", action="store_true", help="start a new lake from the early tables"
    )
    lake.add_argument(
        "--backfill",
        action="store_true",
        help="promote valid raw orders along with the next batch",
    )
    return parser


def _database_table(
    spark: SparkSession, args: argparse.Namespace, url: str, name: str, spec: TableSpec
) -> JdbcTable:
    return JdbcTable(
        spark,
        url,
        name,
        spec,
        json.loads(args.login.read_text(encoding="utf-8")) if args.login else {},
    )


def _load_job_inputs(
    shop: Shop, args: argparse.Namespace
) -> Sequence[DataFrame | ChangingTable]:
    if args.chain in ("topics", "layered"):
        return shop.topics(args.servers)
    if args.chain == "lake" or not args.snapshot_url:
        return shop.live_orders(), shop.live_users()
    snapshot_table = partial(_database_table, shop.spark, args, args.snapshot_url)
    return (
        ChangingTable(
            ORDERS,
            snapshot_table("orders", ORDERS).read(),
            shop.stream("order_changes"),
        ),
        ChangingTable(
            USERS, snapshot_table("users", USERS).read(), shop.stream("user_changes")
        ),
    )


def _build_stream_job(shop: Shop, args: argparse.Namespace) -> StreamJob:
    spark = shop.spark
    if args.chain == "lake":
        return LakeJob(
            spark,
            args.target,
            early=shop.early_rows() if args.early else None,
            backfill=args.backfill,
        )
    if args.chain == "layered":
        chain = MetricsChain(spark, args.target, fresh=args.fresh)
    else:
        jdbc_table = args.serve_url and _database_table(
            spark, args, args.serve_url, args.serve_table, SERVING_ORDERS
        )
        chain_cls = ServingChain if args.chain == "serving" else TopicServingChain
        chain = chain_cls(spark, args.target, fresh=args.fresh, database=jdbc_table)
    if args.mirror_servers:
        chain.mirror = lambda layer, records: broker.send_to_topic(
            records, args.mirror_servers, layer
        )
    return chain


def _run_stream_job(shop: Shop, args: argparse.Namespace) -> None:
    query = _build_stream_job(shop, args).start(
        *_load_job_inputs(shop, args), interval=None if args.once else args.interval
    )
    with suppress(KeyboardInterrupt):
        query.awaitTermination()
    query.stop()


def main(argv: Sequence[str] | None = None, queries: Queries = QUERIES) -> None:
    parser = _build_argument_parser(queries)
    args = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)

    if args.command == "list":
        for name, query in queries.items():
            print(
                f"{name}({', '.join(_get_parameter_parsers(query))})\n    {inspect.getdoc(query).splitlines()[0]}"
            )
    elif args.command == "follow":
        _run_stream_job(Shop(build_session(), args.data), args)
    else:
        try:
            parameters = _parse_parameters(queries[args.query], args.parameters)
        except ValueError as error:
            parser.error(str(error))
        result = queries[args.query](build_session(), args.data, **parameters)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()
