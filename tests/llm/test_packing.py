import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from jobgauge.llm.packing import (
    attention_costs,
    pack_best_fit,
    pack_documents,
    pack_tokens,
)
from jobgauge.llm.tokens import build_encoding, read_ranks, token_count, token_ids
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

COSTS = attention_costs([8, 16, 32], overhead=2, attention_span=128)


def make_token_counts_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, tokens long")


def assert_valid_packing(chunks, rows):
    """Assert that sequences have no gaps or overlaps and that the chunks cover every non-empty input row."""
    spans_by_sequence = defaultdict(list)
    spans_by_copy = defaultdict(list)
    for chunk in chunks:
        spans_by_sequence[chunk.sequence_id, chunk.capacity].append(
            (chunk.offset, chunk.length)
        )
        spans_by_copy[chunk.doc_id, chunk["copy"]].append((chunk.start, chunk.length))

    def get_contiguous_length(spans):
        end = 0
        for start, length in sorted(spans):
            assert start == end and length > 0
            end += length
        return end

    assert len({sequence_id for sequence_id, _ in spans_by_sequence}) == len(
        spans_by_sequence
    )
    for (_, capacity), spans in spans_by_sequence.items():
        assert capacity == min(
            length for length in COSTS if length >= get_contiguous_length(spans)
        )
    reconstructed = Counter(
        (doc_id, get_contiguous_length(spans))
        for (doc_id, _), spans in spans_by_copy.items()
    )
    assert reconstructed == Counter(row for row in rows if row[1])


def unpack_sequences(sequences, costs):
    """Validate sequences padded with -1 and yield ``(doc_id, start, tokens)`` for each chunk."""
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        num_tokens = sum(row.lengths)
        assert row.capacity == min(length for length in costs if length >= num_tokens)
        assert row.tokens[num_tokens:] == [-1] * (row.capacity - num_tokens)
        ends = accumulate(row.lengths)
        for doc_id, start, length, end in zip(
            row.doc_ids, row.starts, row.lengths, ends
        ):
            yield doc_id, start, tuple(row.tokens[end - length : end])


@given(st.lists(st.integers(1, 32), min_size=1, max_size=60))
def test_best_fit_matches_linear_scan_of_bins(sizes):
    free_space, remaining_tokens = [], sum(sizes)
    bins, _, _ = pack_best_fit(sizes, COSTS)
    for item in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        candidates = [space for space in free_space if space >= sizes[item]]
        if candidates:
            assert free_space[bins[item]] == min(candidates)
        else:
            assert bins[item] == len(free_space)
            valid_lengths = [length for length in COSTS if length >= sizes[item]]
            free_space.append(
                min(
                    valid_lengths,
                    key=lambda length: COSTS[length] / min(length, remaining_tokens),
                )
            )
        free_space[bins[item]] -= sizes[item]
        remaining_tokens -= sizes[item]


def test_bin_capacity_is_chosen_by_cost_and_last_bin_shrinks():
    assert list(pack_best_fit([4] * 5, {4: 4, 8: 5})[2]) == [8, 8, 4]
    assert list(pack_best_fit([4] * 5, {4: 4, 8: 9})[2]) == [4] * 5
    assert list(pack_best_fit([5, 5, 5], {6: 6, 8: 7})[2]) == [6, 6, 6]


def test_packs_every_token_once_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice([3, 5, 9, 17, 31, 32, 33, 100])) for doc_id in range(300)
    ]
    rows += [(1000, 7)] * 150 + [
        (None, 6),
        (None, 6),
        (1001, 0),
        (1002, None),
        (1003, 10_000),
    ]
    input_df = with_conflicting_columns(make_token_counts_df(spark, rows))
    packed_df = pack_documents(input_df, col("tokens"), COSTS, documents_per_shard=100)
    chunks = packed_df.collect()
    assert_valid_packing(chunks, rows)
    assert (
        len({chunk.sequence_id >> 32 for chunk in chunks if chunk.doc_id == 1000}) == 5
    )
    repacked_df = pack_documents(
        input_df.repartition(3), col("tokens"), COSTS, documents_per_shard=100
    )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(packed_df)


def test_empty_input_returns_no_rows_and_empty_costs_raise(spark):
    assert (
        pack_documents(make_token_counts_df(spark, []), col("tokens")).collect() == []
    )
    with pytest.raises(ValueError, match="sequence length"):
        pack_documents(make_token_counts_df(spark, []), col("tokens"), {})


def test_token_counts_match_full_text_encoding(spark):
    rng = random.Random(1)
    separators = [" ", "  ", "\n", "\n\n ", " \n", "'s ", ". "]
    long_text = "".join(prose(rng, 3) + rng.choice(separators) for _ in range(20_000))
    texts = [long_text, "<|endoftext|> is plain text here", *EDGE_CASE_TEXTS]
    counts_df = documents(spark, texts).select("doc_id", token_count(col("text")))
    encode = build_encoding(read_ranks()).encode_ordinary
    *regular_counts, long_word_count = [
        count for _, count in sorted(counts_df.collect())
    ]
    assert regular_counts == [len(encode(text or "")) for text in texts[:-1]]
    assert long_word_count == 200 * len(encode("x" * 1_000))


def test_packed_sequences_contain_every_token_once(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, rng.choices(range(999), k=rng.randint(1, 70))) for doc_id in range(200)
    ]
    rows += [(200, [7] * 9)] * 150 + [(None, [1, 2]), (201, []), (202, None)]
    rows += [(203, list(range(10_000))), (203, [5])]
    input_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, ids array<long>")
    )
    sequences = pack_tokens(
        input_df, col("ids"), -1, COSTS, tokens_per_shard=4_000
    ).collect()
    assert Counter(unpack_sequences(sequences, COSTS)) == Counter(
        (doc_id, start, tuple(ids[start : start + 32]))
        for doc_id, ids in rows
        for start in range(0, len(ids or []), 32)
    )
    for skewed_id in (200, 203):
        assert (
            len(
                {row.sequence_id >> 32 for row in sequences if skewed_id in row.doc_ids}
            )
            == 5
        )
    assert pack_tokens(input_df.limit(0), col("ids"), -1).collect() == []


def test_packed_sequences_decode_to_original_texts(spark):
    texts = [prose(random.Random(3), 9_000), *EDGE_CASE_TEXTS]
    costs = attention_costs([256, 1_024])
    sequences = pack_tokens(
        documents(spark, texts), token_ids(col("text")), -1, costs
    ).collect()
    tokens_by_doc = defaultdict(list)
    for doc_id, _, tokens in sorted(unpack_sequences(sequences, costs)):
        tokens_by_doc[doc_id] += tokens
    decode = build_encoding(read_ranks()).decode
    assert [decode(tokens_by_doc[doc_id]) for doc_id in range(len(texts))] == [
        text or "" for text in texts
    ]
