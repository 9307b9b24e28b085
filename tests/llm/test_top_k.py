import math
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from jobgauge.llm.queries import nearest_embeddings
from jobgauge.llm.top_k import search_sorted_lists, top_inner_products
from tests.llm.corpus import with_conflicting_columns, write_corpus


def brute_force_top_k(queries, vectors, k):
    results = []
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(results)


def make_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, vector array<long>")


def run_top_k_search(*args, **kwargs):
    return sorted(map(tuple, top_inner_products(*args, **kwargs).collect()))


@given(
    st.integers(0, 10_000),
    st.integers(1, 40),
    st.integers(1, 5),
    st.sampled_from([1, 3, 500]),
)
def test_sorted_list_search_returns_exact_top_k(seed, num_vectors, dim, max_abs):
    rng = np.random.default_rng(seed)
    queries, vectors = (
        rng.integers(-max_abs, max_abs + 1, (n, dim)) * 1.0 for n in (6, num_vectors)
    )
    k = min(3, num_vectors)
    expected = np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :k]
    assert (search_sorted_lists(queries, vectors, k)[0] == np.sort(expected)).all()


def test_search_stops_early_when_no_unseen_vector_can_enter_top_k():
    vectors = np.random.default_rng(0).integers(0, 10, (640, 4)) * 1.0
    vectors[[5, 77]] = 100
    top_indices, depths = search_sorted_lists(
        np.array([[1.0, 2, 3, 4], [1, -1, 1, -1]]), vectors, 2
    )
    assert list(top_indices[0]) == [5, 77]
    assert depths[0] == 10 < depths[1]


def test_sharded_search_matches_brute_force_with_duplicate_vectors(spark):
    rng = random.Random(0)
    vectors = {
        vec_id: [rng.randint(-3, 3) for _ in range(5)] for vec_id in range(-20, 180)
    }
    vectors |= {vec_id: [3, 3, -3, 0, 1] for vec_id in range(200, 300)}
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 10 == 0}
    input_dfs = [
        with_conflicting_columns(make_vectors_df(spark, side.items()))
        for side in (queries, vectors)
    ]
    results = run_top_k_search(*input_dfs, k=7, rows_per_shard=40, queries_per_block=12)
    assert results == brute_force_top_k(queries, vectors, 7)


def test_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [2, 1],
        2: [5],
        3: [],
        4: [0, 0, 9],
        5: [2**31 - 1, 1],
        6: [2**31 - 1, 2],
    }
    ignored_rows = [(7, None), (8, [1, None]), (None, [9, 9]), (1, [2, 1]), (2, [4, 4])]
    df = make_vectors_df(spark, [*valid_vectors.items(), *ignored_rows])
    assert run_top_k_search(df, df) == brute_force_top_k(
        valid_vectors, valid_vectors, 10
    )
    assert (
        run_top_k_search(df, make_vectors_df(spark, []))
        == run_top_k_search(make_vectors_df(spark, []), df)
        == []
    )
    overflow_df = make_vectors_df(spark, [(1, [2**62])])
    assert run_top_k_search(overflow_df, overflow_df) == []
    assert run_top_k_search(overflow_df, overflow_df, skip_own_id=False) == [
        (1, 1, 1, 2**63 - 1)
    ]


def test_embeddings_are_floored_and_must_be_finite(spark, tmp_path):
    embeddings = [
        [0.5, -0.0001],
        [1.0, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [None, 1.0],
        None,
    ]
    rows = [
        {"vec_id": vec_id, "embedding": embedding}
        for vec_id, embedding in enumerate(embeddings)
    ]
    results = nearest_embeddings(
        spark, write_corpus(spark, tmp_path, embeddings=rows)
    ).collect()
    assert list(map(tuple, results)) == [(0, 1, 1, 512 * 1024 - 1024)]
