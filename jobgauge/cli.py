"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from jobgauge import schemas
from jobgauge.plans import enrichment, ingest, maintenance, refresh, reports, tagging
from jobgauge.queries import get_catalog
from jobgauge.session import build_session
from jobgauge.sources.feeds import Feed, read_feed
from jobgauge.sources.store import POSTINGS, Store
from jobgauge.streaming import adverts, store_feeds, weekly_counts
from jobgauge.vocabulary import Vocabulary


def print_skill_report(spark: SparkSession, location: str) -> None:
    """Print the most requested skills: overall, by role and by category."""
    for line in reports.format_skill_report(reports.run_skill_report(spark, location)):
        print(line)


def read_stored_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Show or save a table of the store or of a job's output."""
    store = Store(spark, location)
    return store.postings() if table == POSTINGS else store.read(table)


def run_query(spark: SparkSession, query: str, data_dir: str) -> DataFrame:
    """Show or save the result of a named query over a data folder."""
    return get_catalog()[query].run(spark, data_dir)


COMMANDS = {
    "migrate": maintenance.run_migration,
    "ingest": ingest.run_ingest,
    "enrich": enrichment.run_enrichment,
    "tag": tagging.run_tagging,
    "refresh": refresh.run_weekly_refresh,
    "catch-up": refresh.run_catch_up,
    "report": print_skill_report,
    "dashboard": reports.run_dashboard,
    "role-page": reports.run_role_dashboard,
    "vacancies": reports.run_vacancy_publication,
    "plan-fetches": reports.run_fetch_planning,
    "monitor": reports.run_pull_monitor,
    "validate": ingest.run_validation,
    "upsert": ingest.run_upsert,
    "backfill-urls": ingest.run_url_backfill,
    "update-texts": enrichment.run_description_updates,
    "skipped": enrichment.list_skipped_postings,
    "append-tags": tagging.run_skill_batches,
    "retag": tagging.run_retagging,
    "repair-tags": tagging.run_tag_repair,
    "history": reports.run_change_history,
    "filter": reports.run_keyword_filter,
    "compact": maintenance.run_compaction,
    "stream-ingest": store_feeds.ingest_stream,
    "stream-refresh": store_feeds.refresh_stream,
    "stream-pages": store_feeds.page_stream,
    "stream-demand": weekly_counts.skill_demand_stream,
    "stream-active": weekly_counts.active_adverts_stream,
    "stream-spells": adverts.listing_spells_stream,
    "stream-backlog": adverts.fetch_backlog_stream,
    "stream-alerts": adverts.new_advert_alerts_stream,
    "show": read_stored_table,
    "query": run_query,
}

_INPUT_FEEDS = {
    "responses": "landed search responses",
    "snapshots": "fetched pages",
    "sightings": "flat sightings of adverts",
    "updates": "page texts by posting id",
    "batches": "handed-in batches of tags",
    "edits": "changes to the vocabulary",
    "keywords": "words that exclude a title",
    "vocabulary": "a skill list (default: the store's, else the standard one)",
}

_OPTIONS = {
    "location": {"help": "the store"},
    "output": {"help": "where the result tables are kept"},
    "run_date": {
        "type": date.fromisoformat,
        "help": "the date for new tags, as yyyy-mm-dd",
    },
    "postings": {"nargs": "+", "help": "existing Parquet postings to adopt"},
    "skills": {"nargs": "+", "help": "existing Parquet tags to adopt"},
    "top_skills": {"type": int, "help": "the length of the skill ranking"},
    "role": {"help": "the search whose figures are shown"},
    "delay": {"type": float, "help": "the seconds between two requests to one host"},
    "baseline_weeks": {
        "type": int,
        "help": "how many earlier weeks a pull is compared with",
    },
    "low": {
        "type": Fraction,
        "help": "a pull under this multiple of the usual size is low",
    },
    "high": {
        "type": Fraction,
        "help": "a pull over this multiple of the usual size is high",
    },
    "degraded": {
        "type": Fraction,
        "help": "the allowed rise in the share of incomplete adverts",
    },
    "table": {"help": "the name of the table"},
    "query": {
        "choices": get_catalog(),
        "metavar": "NAME",
        "help": "see the command 'queries'",
    },
    "data_dir": {"help": "a folder with one <table>.parquet per table"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="jobgauge", description="Job-market analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the named queries.")
    for name, job in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        parameters = _get_job_parameters(job)
        for parameter in parameters.values():
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=None if required else parameter.default,
                **_OPTIONS.get(parameter.name)
                or {"help": f"path of {_INPUT_FEEDS[parameter.name]}"},
            )
        if parameters.keys() & _INPUT_FEEDS:
            subparser.add_argument(
                "--format", choices=["parquet", "orc", "json"], default="parquet"
            )
        if name.startswith("stream-"):
            subparser.add_argument(
                "--files-per-batch", type=int, help="default: all landed files"
            )
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--save", help="write the whole result to this new Parquet folder"
            )
            subparser.add_argument(
                "--rows", type=int, default=20, help="rows to show otherwise"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in get_catalog().items():
            print(f"{name}: {query.purpose}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("jobgauge").setLevel(logging.INFO)
    spark = build_session()
    job = COMMANDS[args.command]
    result = job(
        spark,
        **{
            name: _resolve_argument(spark, args, name)
            for name in _get_job_parameters(job)
        },
    )
    if isinstance(result, DataFrame):
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(args.rows, truncate=60)


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return dict(list(inspect.signature(job).parameters.items())[1:])


def _resolve_argument(spark: SparkSession, args: argparse.Namespace, name: str):
    value = getattr(args, name)
    if value is None or name not in _INPUT_FEEDS:
        return value
    feed = Feed(value, args.format, getattr(args, "files_per_batch", None))
    if name == "vocabulary":
        return Vocabulary.from_table(read_feed(spark, feed, schemas.VOCABULARY))
    return feed
