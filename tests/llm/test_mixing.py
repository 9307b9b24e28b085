import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from jobgauge.llm.expressions import word_count
from jobgauge.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    allocate_sainte_lague,
)
from jobgauge.llm.queries import build_weighted_mixture
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    with_conflicting_columns,
    words,
)

WEIGHTS = {"hot": 1, "small": 6, "plain": 2, None: 1}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 120 + ["small"] * 4 + ["plain"] * 50 + [None] * 30 + ["unlisted"] * 5
    )
    rows = [
        {"doc_id": doc_id, "source": source, "n_chars": rng.randint(1, 60)}
        for doc_id, source in enumerate(sources)
    ]
    return with_conflicting_columns(make_corpus_df(spark, "documents", rows))


def run_mix_sources(corpus_df, **overrides):
    options = {"block_tokens": 10, "blocks_per_shard": 50} | overrides
    return mix_sources(corpus_df, col("n_chars"), WEIGHTS, **options)


@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(0, 60)), min_size=1, max_size=6)
)
def test_sainte_lague_matches_sequential_highest_quotient_allocation(parties):
    votes, limits = zip(*parties)
    seats = [0] * len(parties)
    for total_seats in range(1, sum(limits) + 1):
        eligible = [
            party for party in range(len(parties)) if seats[party] < limits[party]
        ]
        seats[
            max(
                eligible, key=lambda party: Fraction(votes[party], 2 * seats[party] + 1)
            )
        ] += 1
        assert allocate_sainte_lague(votes, limits, total_seats) == seats


def test_capped_targets_redistribute_excess_until_no_source_exceeds_cap():
    assert compute_capped_targets([5, 2, 1], [30, 300, 3000], Fraction(1110)) == [
        30,
        300,
        780,
    ]
    assert compute_capped_targets([1, 0, 1], [10, 99, 20], Fraction(100)) == [10, 0, 20]


def test_fixed_size_blocks_fill_every_shard_quota(corpus):
    mixture = run_mix_sources(corpus)
    spans = mixture.spans.collect()
    quotas = mixture.quotas.collect()
    sampled_df = mixture.taken()
    doc_sizes = dict(sampled_df.select("doc_id", "size").collect())
    token_counts = Counter(
        (span.doc_id, span["copy"], span.start + offset)
        for span in spans
        for offset in range(span.length)
    )
    assert set(token_counts.values()) == {1}
    assert all(
        copy < 3 and 0 <= position < doc_sizes[doc_id]
        for doc_id, copy, position in token_counts
    )

    block_sizes = Counter()
    for span in spans:
        block_sizes[span.shard, span.source, span.block] += span.length
    assert [source for (_, source, _), size in block_sizes.items() if size != 10] in (
        [],
        ["small"],
    )
    block_counts = Counter((shard, source) for shard, source, _ in block_sizes)
    assert block_counts == {
        (quota.shard, quota.source): quota.blocks for quota in quotas
    }

    totals = (
        sampled_df.groupBy("source", "target", "source_size").sum("taken").collect()
    )
    budget = sum(doc_sizes.values())
    last_shard = max(quota.shard for quota in quotas)
    assert sum(row.target for row in totals) == pytest.approx(budget)
    for source, target, source_size, actual in totals:
        assert abs(actual - target) <= 10
        assert (target == 3 * source_size) == (source == "small")
        assert (actual == 0) == (source == "unlisted")
        assert all(
            abs(block_counts[shard, source] - 50 * target / budget) < 2
            for shard in range(last_shard)
        )


def test_sampling_depends_on_seed_not_partitioning(corpus):
    baseline = collect_sorted_rows(run_mix_sources(corpus).spans)
    assert collect_sorted_rows(run_mix_sources(corpus.repartition(5)).spans) == baseline
    assert collect_sorted_rows(run_mix_sources(corpus, seed=1).spans) != baseline


def test_sources_are_weighted_in_code_point_order_with_null_last(spark):
    rows = [
        {"doc_id": doc_id, "source": source, "text": "w " * 1500}
        for doc_id, source in enumerate(["a", None, "B", "", "é"])
    ]
    sampled_df = build_weighted_mixture(
        make_corpus_df(spark, "documents", rows)
    ).taken()
    targets = dict(sampled_df.select("source", "target").collect())
    assert targets == {"": 2500, "B": 1000, "a": 500, "é": 2500, None: 1000}


def test_handles_edge_case_texts_and_null_or_duplicate_ids(spark):
    rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [{"doc_id": 50, "text": "said twice"}] * 2 + [{"text": "no id at all"}]
    corpus_df = make_corpus_df(spark, "documents", rows)
    mixture = mix_sources(
        corpus_df, word_count(col("text")), {None: 1}, share=2, block_tokens=1
    )
    doc_sizes = {
        doc_id: len(words(text)) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    } | {50: 4, None: 4}
    actual = {row.doc_id: (row.size, row.taken) for row in mixture.taken().collect()}
    assert actual == {doc_id: (size, 2 * size) for doc_id, size in doc_sizes.items()}
    whole_docs_df = mixture.whole_documents(with_conflicting_columns(corpus_df))
    assert whole_docs_df.columns == with_conflicting_columns(corpus_df).columns
    assert Counter(row.doc_id for row in whole_docs_df.collect()) == {
        3: 2,
        4: 2,
        5: 2,
        50: 4,
        None: 2,
    }


def test_raises_when_max_sources_is_exceeded(corpus):
    with pytest.raises(ValueError, match="at most 2 sources"):
        run_mix_sources(corpus, max_sources=2)
