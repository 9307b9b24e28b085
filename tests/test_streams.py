"""Tests for streaming jobs with multiple micro-batches, late and duplicate rows, and restarts."""

import pytest

from jobgauge.plans.maintenance import register_existing_files
from jobgauge.queries import streams
from jobgauge.queries.inputs import read_vocabulary
from jobgauge.sources.feeds import Feed, table_path
from jobgauge.sources.store import RUNS, open_store
from jobgauge.streaming import adverts, store_feeds, weekly_counts
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.tables import append_feed_file, read_rows, make_response


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def store_location(spark, awkward_data, location):
    table_paths = [
        [table_path(awkward_data, name)] for name in ("job_postings", "job_skills")
    ]
    register_existing_files(spark, location, *table_paths)
    return location


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def rough_ride(tmp_path, stopping_at_commit):
    """Return a helper that runs a stream over three batches plus a replay of the first.

    The stream is interrupted once before a commit and once after it.
    """

    def run_with_restarts(table, batches, run_stream):
        feed = Feed(append_feed_file(tmp_path, table, batches[0]), files_per_batch=1)
        run_stream(feed)
        append_feed_file(tmp_path, table, batches[1])
        for published in (False, True):
            with stopping_at_commit(published=published):
                run_stream(feed)
        append_feed_file(tmp_path, table, batches[2])
        append_feed_file(tmp_path, table, batches[0])
        return run_stream(feed)

    return run_with_restarts


def split_into_thirds(rows):
    size = len(rows) // 3
    return rows[:size], rows[size : 2 * size], rows[2 * size :]


def read_in_arrival_order(data_dir):
    rows = read_rows(data_dir, "search_responses")
    return sorted(
        rows, key=lambda row: (row["pulled_date"], row["query_ord"], row["response_id"])
    )


def test_ingest_stream_matches_sql(spark, awkward_data, store_location, rough_ride):
    batches = split_into_thirds(read_in_arrival_order(awkward_data))
    rough_ride(
        "search_responses",
        batches,
        lambda feed: store_feeds.ingest_stream(spark, feed, store_location),
    )
    postings = open_store(spark, store_location).postings()
    expected_sql = f"SELECT * EXCLUDE (id) FROM ({streams.STREAM_INGEST_SQL})"
    assert_matches_sql(postings.drop("id"), expected_sql, awkward_data)
    assert postings.select("id").distinct().count() == postings.count()


def test_refresh_stream_matches_sql(spark, awkward_data, store_location, rough_ride):
    rows = read_in_arrival_order(awkward_data)
    pull_dates = sorted({row["pulled_date"] for row in rows})
    date_groups = [pull_dates[:1], pull_dates[1:3], pull_dates[3:]]
    batches = [
        [row for row in rows if row["pulled_date"] in dates] for dates in date_groups
    ]
    snapshots = table_path(awkward_data, "page_snapshots")
    vocabulary = read_vocabulary(spark, awkward_data)
    rough_ride(
        "search_responses",
        batches,
        lambda feed: store_feeds.refresh_stream(
            spark, feed, snapshots, store_location, vocabulary
        ),
    )
    appended_tags = open_store(spark, store_location).run_tags()
    assert_matches_sql(appended_tags, streams.STREAM_REFRESH_SQL, awkward_data)


def test_refresh_stream_is_independent_of_batch_boundaries(
    spark, tmp_path, stopping_at_commit
):
    snapshots = append_feed_file(tmp_path, "page_snapshots", [])
    for i, skill in enumerate(["SQL", "Python", "Excel"]):
        adverts = [
            {"id": source_id, "description": skill}
            for source_id in (i, "in every file")
        ]
        feed_path = append_feed_file(
            tmp_path, "search_responses", [make_response(i, adverts, query_ord=-i)]
        )

    def run_stream(store_name, files_per_batch):
        location = str(tmp_path / store_name)
        feed = Feed(feed_path, files_per_batch=files_per_batch)
        store_feeds.refresh_stream(spark, feed, snapshots, location)
        store = open_store(spark, location)
        return [
            collect_sorted_rows(df)
            for df in (store.postings(), store.skills(), store.read(RUNS))
        ]

    single_batch_result = run_stream("whole", None)
    assert list(map(len, single_batch_result)) == [4, 4, 1]
    assert run_stream("in pairs", 2) == single_batch_result
    with stopping_at_commit(3, published=True):
        run_stream("stopped", 1)
    assert run_stream("stopped", 1) == single_batch_result


def test_refresh_stream_stores_late_arriving_response(spark, tmp_path, location):
    snapshots = append_feed_file(tmp_path, "page_snapshots", [])
    for response_id in (1, 2):
        feed = append_feed_file(
            tmp_path,
            "search_responses",
            [make_response(response_id, [{"id": response_id}])],
        )
        store_feeds.refresh_stream(spark, feed, snapshots, location)
    assert collect_sorted_rows(open_store(spark, location).postings("source_id")) == [
        ("1",),
        ("2",),
    ]


def test_page_stream_matches_sql(spark, awkward_data, store_location, rough_ride):
    batches = split_into_thirds(read_rows(awkward_data, "page_snapshots"))
    rough_ride(
        "page_snapshots",
        batches,
        lambda feed: store_feeds.page_stream(spark, feed, store_location),
    )
    page_texts = open_store(spark, store_location).streamed_pages()
    assert_matches_sql(page_texts, streams.STREAM_PAGE_ENRICHMENT_SQL, awkward_data)


def test_skill_demand_stream_matches_sql(spark, awkward_data, output, rough_ride):
    vocabulary = read_vocabulary(spark, awkward_data)
    result = rough_ride(
        "sightings",
        split_into_thirds(read_rows(awkward_data, "sightings")),
        lambda feed: weekly_counts.skill_demand_stream(spark, feed, output, vocabulary),
    )
    assert_matches_sql(result, streams.STREAM_SKILL_DEMAND_SQL, awkward_data)


def test_active_adverts_stream_matches_sql(spark, awkward_data, output, rough_ride):
    rows = sorted(
        read_rows(awkward_data, "sightings"), key=lambda row: row["pulled_date"]
    )
    early, middle, late = split_into_thirds(rows)
    result = rough_ride(
        "sightings",
        [middle, late, early],
        lambda feed: weekly_counts.active_adverts_stream(spark, feed, output),
    )
    assert_matches_sql(result, streams.STREAM_ACTIVE_ADVERTS_SQL, awkward_data)


def test_listing_spells_stream_matches_sql(spark, awkward_data, output, rough_ride):
    result = rough_ride(
        "sightings",
        split_into_thirds(read_rows(awkward_data, "sightings")),
        lambda feed: adverts.listing_spells_stream(spark, feed, output),
    )
    assert_matches_sql(result, streams.STREAM_LISTING_SPELLS_SQL, awkward_data)


def test_fetch_backlog_stream_matches_sql(
    spark, awkward_data, tmp_path, output, rough_ride
):
    fetch_batches = list(split_into_thirds(read_rows(awkward_data, "page_snapshots")))
    batch_iter = iter([*fetch_batches, fetch_batches[0]])

    def run_stream(sightings):
        snapshots = append_feed_file(tmp_path, "page_snapshots", next(batch_iter))
        return adverts.fetch_backlog_stream(spark, sightings, snapshots, output)

    result = rough_ride(
        "sightings", split_into_thirds(read_rows(awkward_data, "sightings")), run_stream
    )
    assert_matches_sql(result, streams.STREAM_FETCH_BACKLOG_SQL, awkward_data)


def test_alerts_are_emitted_once_and_never_updated(
    spark, awkward_data, store_location, output, rough_ride
):
    alert_snapshots = []

    def run_stream(feed):
        alerts = adverts.new_advert_alerts_stream(spark, feed, store_location, output)
        alert_snapshots.append(set(alerts.collect()))
        return alerts

    result = rough_ride(
        "sightings", split_into_thirds(read_rows(awkward_data, "sightings")), run_stream
    )
    expected_sql = (
        f"SELECT source_id, search_query FROM ({streams.STREAM_NEW_ADVERT_ALERTS_SQL})"
    )
    assert_matches_sql(
        result.select("source_id", "search_query"), expected_sql, awkward_data
    )
    assert set() < alert_snapshots[0] < alert_snapshots[-1]
