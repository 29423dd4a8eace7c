"""The command line: every stage, update, lookup and report as a Spark application."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from regilink.operators.gold import entity_documents
from regilink.plans import incremental, refresh, serving
from regilink.plans.lake import PUBLIC_TABLES, Lake
from regilink.session import get_session
from regilink.sources.files import parquet_scan, parquet_sink

_QUERY_PACKAGES = (
    "sources",
    "operators",
    "linkage",
    "search",
    "geo",
    "plans",
    "learning",
)


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` modules, keyed by name."""
    modules = (
        import_module(f"regilink.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    def make_parent() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    lake_opts = make_parent()
    raw_opts = make_parent()
    rule_opts = make_parent()
    output_opts = make_parent()
    lake_opts.add_argument(
        "--lake", required=True, help="root folder of the stored tables"
    )
    raw_opts.add_argument(
        "--raw", required=True, help="folder with the sirene, rna and ban CSV folders"
    )
    raw_opts.add_argument(
        "--sample",
        action="store_const",
        const=refresh.SAMPLE_ROWS,
        help=f"development mode: load at most {refresh.SAMPLE_ROWS} rows per source",
    )
    rule_opts.add_argument(
        "--threshold",
        type=float,
        help="of the fuzzy rule; by default that of the stored links",
    )
    output_opts.add_argument(
        "--out", help="new folder for the result as Parquet; else some rows are shown"
    )

    parser = argparse.ArgumentParser(prog="regilink", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        return subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )

    add_command(
        "refresh",
        "run ingest, normalize, match and views",
        lake_opts,
        raw_opts,
        rule_opts,
    )
    add_command("ingest", "load the raw CSV files into bronze", lake_opts, raw_opts)
    add_command("normalize", "turn bronze into silver", lake_opts)
    add_command("match", "link establishments and associations", lake_opts, rule_opts)
    add_command(
        "views",
        "publish the golden record, the statistics and the search index",
        lake_opts,
    )
    add_command(
        "resume",
        "finish a refresh, keeping the products that are up to date",
        lake_opts,
        rule_opts,
    )
    add_command("export", "write the golden record as JSON documents", lake_opts)
    add_command(
        "apply-changes", "carry a change feed through all products", lake_opts
    ).add_argument("updates", help="Parquet rows of the change feed")
    add_command(
        "merge-delivery", "merge association shards into bronze", lake_opts
    ).add_argument("delivery", help="folder with the CSV shards")
    add_command(
        "apply-delivery", "carry association shards through all products", lake_opts
    ).add_argument("delivery", help="folder with the CSV shards")
    add_command(
        "publish",
        "put links, golden record and statistics at fixed Parquet paths",
        lake_opts,
    )
    add_command(
        "expired",
        "list the folders that a retention job may remove, one per line",
        lake_opts,
    )
    add_command(
        "siret", "print the document of one establishment", lake_opts
    ).add_argument("siret")
    add_command(
        "stats", "print the statistics of one postal code", lake_opts
    ).add_argument("postal_code")

    search_parser = add_command(
        "search", "print the first results of one search", lake_opts
    )
    search_parser.add_argument("q")
    search_parser.add_argument("--dept", help="keep postal codes that start like this")
    search_parser.add_argument(
        "--postal-code", help="keep this postal code, unless --dept is given"
    )

    answer_parser = add_command(
        "answer", "answer a table of requests", lake_opts, output_opts
    )
    answer_parser.add_argument("kind", choices=serving.REQUEST_HANDLERS)
    answer_parser.add_argument("requests", help="Parquet table of requests")

    query_parser = add_command(
        "query", "run a named query on a folder of Parquet tables", output_opts
    )
    query_parser.add_argument(
        "name",
        choices=sorted(get_available_queries()),
        metavar="name",
        help="%(choices)s",
    )
    query_parser.add_argument("folder")
    return parser


def _run_command(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | dict | None:
    if args.command == "query":
        return get_available_queries()[args.name](spark, args.folder)

    lake = Lake(spark, args.lake)
    threshold = getattr(args, "threshold", None)
    rules = None if threshold is None else replace(lake.rules(), threshold=threshold)
    match args.command:
        case "refresh":
            outcomes = refresh.refresh_registry(lake, args.raw, rules, args.sample)
            return refresh.refresh_report(lake, outcomes)
        case "ingest":
            outcomes = refresh.ingest_sources(lake, args.raw, max_rows=args.sample)
            return refresh.refresh_report(lake, outcomes)
        case "normalize" | "match" | "views":
            return refresh.refresh_report(
                lake, refresh.RefreshPipeline(lake, rules).run([args.command])
            )
        case "resume":
            return refresh.refresh_report(
                lake, refresh.RefreshPipeline(lake, rules, resume=True).run()
            )
        case "export":
            lake.export(
                "entity_documents", entity_documents(lake["golden_record"].read())
            )
        case "apply-changes":
            incremental.apply_changes(lake, parquet_scan(spark, args.updates))
        case "apply-delivery":
            return (
                incremental.apply_delivery(lake, args.delivery)
                .groupBy("change")
                .count()
            )
        case "publish":
            for name in PUBLIC_TABLES:
                lake.publisher().publish(name, lake[name].read())
        case "expired":
            for path in lake.expired():
                print(path)
        case "merge-delivery":
            delivery_df = incremental.ingest_delivery(lake, args.delivery)
            merged_df = incremental.upsert_associations(lake["rna_bronze"], delivery_df)
            return merged_df.groupBy("change").count()
        case "siret":
            return serving.describe_siret(lake, args.siret)
        case "stats":
            return serving.describe_postal_code(lake, args.postal_code)
        case "search":
            return serving.search_once(lake, args.q, args.dept, args.postal_code)
        case "answer":
            return serving.REQUEST_HANDLERS[args.kind](
                lake, parquet_scan(spark, args.requests)
            )
    return None


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single CLI command. The process exits with an error if the command fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("regilink").setLevel(logging.INFO)
    result = _run_command(get_session(), args)
    if isinstance(result, dict):
        print(json.dumps(result, ensure_ascii=False))
    elif getattr(args, "out", None):
        parquet_sink(result, args.out)
    elif result is not None:
        result.show(truncate=False)
