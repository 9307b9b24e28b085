"""Jobs that publish reports. Read their output with ``TableSet(spark, output).read(name)``."""

import logging
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from jobgauge import schemas
from jobgauge.operators import dashboard
from jobgauge.operators.cleaning import flag_excluded
from jobgauge.operators.demand import build_skill_report
from jobgauge.operators.history import advert_change_history
from jobgauge.operators.monitoring import ALERT_STATUSES, monitor_pulls
from jobgauge.operators.pages import build_fetch_schedule
from jobgauge.operators.roles import ALL_ROLES, role_options
from jobgauge.operators.vacancies import build_vacancies
from jobgauge.session import materialize
from jobgauge.sources.feeds import FeedLike, read_feed
from jobgauge.sources.store import load_report_frames, open_store
from jobgauge.sources.table_set import TableSet

log = logging.getLogger(__name__)

_SECTION_TITLES = {
    "overall": "Most requested skills",
    "role": "Most requested skills by role",
    "category": "Most requested skills by category",
}


def run_skill_report(spark: SparkSession, location: str) -> DataFrame:
    """Return the skills report for the store at ``location``, in display order."""
    postings, skills = load_report_frames(open_store(spark, location))
    return build_skill_report(skills, postings)


def format_skill_report(report: DataFrame) -> Iterator[str]:
    """Yield the skills report as lines of text, with role headings in upper case."""
    for section, rows in groupby(report.toLocalIterator(), lambda row: row.section):
        yield f"# {_SECTION_TITLES[section]}"
        for group, group_rows in groupby(rows, lambda row: row.group_name):
            if group is not None:
                yield f"## {group.upper() if section == 'role' else group}"
            for row in group_rows:
                suffix = (
                    f" ({row.category})"
                    if section == "overall" and row.category
                    else ""
                )
                yield f"{row.rank}. {row.skill or 'no skill'}{suffix}: {row.postings:,}"
            yield ""


def run_dashboard(
    spark: SparkSession, location: str, output: str, top_skills: int = 20
) -> TableSet:
    """Publish the dashboard tables for every role option, atomically replacing the last version."""
    postings, skills = load_report_frames(open_store(spark, location))
    tag_counts = materialize(dashboard.count_postings_by_tag(skills, postings))
    return _publish(
        spark,
        output,
        cards=dashboard.build_dashboard_cards(postings, tag_counts),
        skill_demand=dashboard.skill_demand(tag_counts, top_skills),
        category_share=dashboard.category_share(tag_counts),
        top_companies=dashboard.top_companies(postings),
        role_options=role_options(postings),
        role_skill_matrix=dashboard.role_skill_matrix(tag_counts),
        posting_trend=dashboard.cumulative_postings(postings),
    )


def run_role_dashboard(
    spark: SparkSession, location: str, role: str = ALL_ROLES, top_skills: int = 20
) -> DataFrame:
    """Return all metrics for one role's dashboard page."""
    postings, skills = load_report_frames(open_store(spark, location))
    tag_counts = materialize(dashboard.count_postings_by_tag(skills, postings))
    return dashboard.build_role_page(postings, tag_counts, role, top_skills)


def run_vacancy_publication(
    spark: SparkSession, keywords: FeedLike, location: str, output: str
) -> TableSet:
    """Publish the entry-level ``vacancies``, with reposts merged and employer names normalised."""
    store = open_store(spark, location)
    exclusion_keywords = read_feed(spark, keywords, schemas.KEYWORDS)
    vacancies = build_vacancies(
        store.skills(), store.postings(*schemas.ADVERT.names, "id"), exclusion_keywords
    )
    published = _publish(spark, output, vacancies=vacancies)
    agg_exprs = count("*"), coalesce(F.sum("postings"), lit(0))
    vacancy_count, included_count = published.read("vacancies").agg(*agg_exprs).first()
    input_count = store.postings("id").count()
    counts = {
        "read": input_count,
        "excluded": input_count - included_count,
        "merged": included_count - vacancy_count,
    }
    log.info("postings: %s; vacancies written: %d", counts, vacancy_count)
    return published


def run_fetch_planning(
    spark: SparkSession,
    snapshots: FeedLike,
    location: str,
    output: str,
    delay: float = 1.5,
) -> TableSet:
    """Publish the fetch ``schedule``, and the URLs without a host as ``unscheduled``."""
    snapshots_df = read_feed(spark, snapshots, schemas.SNAPSHOTS)
    urls = build_fetch_schedule(
        open_store(spark, location).pending_pages(), snapshots_df, delay
    )
    has_slot = isnotnull("slot")
    return _publish(
        spark,
        output,
        schedule=urls.filter(has_slot),
        unscheduled=urls.filter(~has_slot),
    )


def run_pull_monitor(
    spark: SparkSession,
    sightings: FeedLike,
    output: str,
    baseline_weeks: int = 4,
    low: Fraction = Fraction(1, 2),
    high: Fraction = Fraction(2),
    degraded: Fraction = Fraction(1, 5),
) -> TableSet:
    """Publish the status of all weekly ``pulls``, and those with an alert status as ``alerts``."""
    sightings_df = read_feed(spark, sightings, schemas.SIGHTINGS)
    pulls = materialize(
        monitor_pulls(sightings_df, baseline_weeks, low, high, degraded)
    )
    alerts = pulls.filter(col("status").isin(*ALERT_STATUSES))
    return _publish(spark, output, pulls=pulls, alerts=alerts)


def run_change_history(
    spark: SparkSession, sightings: FeedLike, output: str
) -> TableSet:
    """Publish the versions of every advert as the ``history`` table."""
    sightings_df = read_feed(spark, sightings, schemas.SIGHTINGS)
    return _publish(spark, output, history=advert_change_history(sightings_df))


def run_keyword_filter(
    spark: SparkSession, keywords: FeedLike, location: str, output: str
) -> TableSet:
    """Split the stored postings by title keywords and publish them as ``kept`` and ``excluded``."""
    postings = open_store(spark, location).postings()
    flagged = flag_excluded(postings, read_feed(spark, keywords, schemas.KEYWORDS))
    is_excluded = col("excluded")
    return _publish(
        spark,
        output,
        kept=flagged.filter(~is_excluded),
        excluded=flagged.filter(is_excluded),
    )


def _publish(spark: SparkSession, output: str, **tables: DataFrame) -> TableSet:
    published = TableSet(spark, output)
    row_counts = published.commit(replace=tables)
    log.info("published %s to %s", row_counts, output)
    return published
