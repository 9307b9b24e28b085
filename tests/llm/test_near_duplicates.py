import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list, size, sort_array

from jobgauge.llm import near_duplicates
from jobgauge.llm.group_links import connect_within_groups
from jobgauge.llm.minhash import MinHash, compute_shingle_sets
from jobgauge.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    prose,
    make_corpus_df,
    with_conflicting_columns,
    words,
)


def make_shingles(text, width):
    tokens = words((text or "").encode().lower().decode())
    starts = range(max(len(tokens) - width + 1, 1))
    return {tuple(tokens[start : start + width]) for start in starts if tokens}


def find_connected_components(num_nodes, edges):
    component_ids = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted([component_ids[src], component_ids[dst]])
        if low != high:
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids


def brute_force_near_duplicates(texts, width):
    shingle_sets = [make_shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
    ]
    roots = find_connected_components(len(texts), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def edited(rng, base_words, num_edits):
    edited_words = list(base_words)
    for position in rng.sample(range(len(edited_words)), num_edits):
        edited_words[position] = f"edit{rng.random()}"
    return edited_words


@pytest.fixture(scope="module")
def hard_texts():
    """Texts with exact duplicates, variants above and below the threshold, an edit chain and a shared passage."""
    rng = random.Random(0)
    base_words = generate_random_words(rng, 100)
    passage = prose(rng, 60)
    texts = [" ".join(edited(rng, base_words, rng.randint(0, 4))) for _ in range(150)]
    chain_words = generate_random_words(rng, 100)
    for _ in range(25):
        chain_words = edited(rng, chain_words, 2)
        texts.append(" ".join(chain_words))
    texts += [f"{passage} {prose(rng, rng.randint(2, 40))}" for _ in range(60)]
    numbered_words = [f"w{i}" for i in range(53)]
    texts += [
        " ".join(numbered_words),
        " ".join(numbered_words[:43]),
        " ".join(numbered_words[11:]),
    ]
    texts += [
        "Two  Words",
        "two\nwords",
        "two words more",
        "ÉCOLE",
        "école",
        *EDGE_CASE_TEXTS * 2,
    ]
    long_text = generate_random_words(rng, 20_000)
    texts += [" ".join(long_text), " ".join(edited(rng, long_text, 100))]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_similarity_estimates_correct_for_random_collisions(bits):
    minhash = MinHash(bands=256, band_size=8, bits=bits)
    texts = [
        " ".join(map(str, range(start, start + 900))) for start in (0, 0, 100, 300, 900)
    ]
    signatures = minhash.sketch(compute_shingle_sets(pa.array(texts), 1)).field(
        "signature"
    )
    assert len(signatures[0].as_py()) * 8 == 2048 * bits
    packed = minhash.unpack(signatures)
    assert minhash.similarity(packed[0], packed[1:]) == pytest.approx(
        [1, 0.8, 0.5, 0], abs=0.06
    )


def test_groups_match_brute_force(spark, hard_texts):
    result_df = group_near_duplicates(
        with_conflicting_columns(documents(spark, hard_texts))
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_near_duplicates(
        hard_texts, 5
    )


def test_oversized_buckets_preserve_connectivity(spark, hard_texts, as_at_scale):
    result_df = group_near_duplicates(
        documents(spark, hard_texts), shingle_words=4, block_members=16
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_near_duplicates(
        hard_texts, 4
    )


def test_documents_sharing_a_passage_are_rebucketed_by_rare_shingles(
    spark, monkeypatch
):
    rng = random.Random(1)
    passage = prose(rng, 43)
    suffixes = [generate_random_words(rng, 20) for _ in range(400)]
    # Truncated copies alternate between exactly at and just below the similarity threshold.
    suffixes += [suffix[: 8 - i % 2] for i, suffix in enumerate(suffixes[:100])]
    texts = [" ".join([passage, *suffix]) for suffix in suffixes]

    rarest_shingles_spy = Mock(wraps=near_duplicates._rarest_shingles)
    monkeypatch.setattr(near_duplicates, "_rarest_shingles", rarest_shingles_spy)
    result_df = group_near_duplicates(
        documents(spark, texts), shingle_words=4, block_members=8
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_near_duplicates(
        texts, 4
    )
    rarest_shingles_spy.assert_called_once()


def test_rarest_shingles_bucket_only_similar_sets_together(spark):
    prefix = "c1 c2 c3 c4 c5 c6 c7"
    texts = [
        f"{prefix} shared a b",
        f"{prefix} shared",
        f"{prefix} d e f",
        f"{prefix} g h i",
    ]
    members_df = documents(spark, texts).withColumnRenamed("doc_id", "node")
    entries_df = near_duplicates._rarest_shingles(members_df, 1, Fraction(4, 5))
    buckets_df = entries_df.groupBy("group").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert [row.nodes for row in buckets_df.filter(size("nodes") > 1).collect()] == [
        [0, 1]
    ]


def test_finds_all_components_in_large_sparse_group(spark):
    def make_neighbour_filter(batch):
        nodes = batch["node"].to_numpy()
        return lambda index, candidates: candidates[
            (np.abs(nodes[candidates] - nodes[index]) == 1)
            & (nodes[candidates] // 10 == nodes[index] // 10)
        ]

    members_df = spark.range(200).selectExpr("7L AS group", "id AS node", "1 AS load")
    components = dict(
        connect_within_groups(members_df, make_neighbour_filter, 20).collect()
    )
    assert len(components) == 200 and len(set(components.values())) == 20
    assert all(component // 10 == node // 10 for node, component in components.items())


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "same"),
        (1, "same"),
        (2, "same"),
        (2, "unlike"),
        (3, "same"),
        (None, "same"),
    ]
    corpus_df = make_corpus_df(
        spark, "documents", [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    assert collect_sorted_rows(
        group_near_duplicates(corpus_df).drop("n_shingles")
    ) == sort_rows(
        [
            (1, 1, True),
            (1, 1, True),
            (2, 1, False),
            (2, 2, True),
            (3, 1, False),
            (None, None, True),
        ]
    )
    deduped_df = drop_near_duplicates(with_conflicting_columns(corpus_df))
    assert deduped_df.columns == with_conflicting_columns(corpus_df).columns
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        (1, "same"),
        (2, "unlike"),
        (None, "same"),
    ]


def test_keeps_distinct_texts_and_drops_duplicates_when_ids_collide(spark):
    rng = random.Random(7)
    duplicate, unique, other_unique, near_duplicate = (
        f"{prefix} {prose(rng, 200)}" for prefix in "zabc"
    )
    rows = [(1, duplicate), (5, duplicate), (5, unique), (5, unique), (5, other_unique)]
    rows += [
        (8, near_duplicate),
        (8, near_duplicate.upper()),
        (8, f"{near_duplicate} more"),
        (9, near_duplicate),
    ]
    input_df = spark.createDataFrame(rows, "doc_id long, text string")
    *leading_rows, (last_id, last_text) = sorted(
        drop_near_duplicates(input_df).collect()
    )
    assert leading_rows == [(1, duplicate), (5, unique), (5, other_unique)]
    assert last_id == 8 and last_text.lower().startswith(near_duplicate)
