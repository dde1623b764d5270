"""Test word-level and byte-level deduplication against brute-force window counts."""

import re
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, length, lit

from plaintscope.llm import arrays, minimisers, substring_dedup, suffix_sorting
from plaintscope.llm.corpus import select_keyed_texts
from plaintscope.llm.substring_dedup import remove_repeated_words
from plaintscope.llm.suffix_dedup import byte_window_config, remove_repeated_bytes
from tests.llm.samples import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)


def removal_flags(sequences, width):
    def iter_windows(sequence):
        return (
            sequence[start : start + width]
            for start in range(len(sequence) - width + 1)
        )

    counts = Counter(
        window for sequence in sequences for window in iter_windows(sequence)
    )
    for sequence in sequences:
        flags = [False] * len(sequence)
        for start, window in enumerate(iter_windows(sequence)):
            if counts[window] > 1:
                flags[start : start + width] = [True] * width
        yield flags


def flags_to_spans(flags):
    spans, start = [], 0
    for flag, run in groupby(flags):
        run_length = len(list(run))
        spans += [(start, start + run_length)] * flag
        start += run_length
    return spans


def make_corpus():
    passage = generate_text("passage", 60)
    rows = [
        (n, f"{generate_text(n, 30 + n)}\n{passage}  {generate_text(-n, n)}")
        for n in range(40)
    ]
    rows += [(100 + n, generate_text(f"clean {n}", 5 * n)) for n in range(30)]
    rows += [
        (200, "la " * 3000),
        (201, "z" * 5000),
        (202, f"{generate_text('own', 50)} x " * 2),
    ]
    rows += [(203, passage.replace(" ", "\t \n")), (204, passage.upper())]
    return rows + make_edge_case_rows()


@pytest.mark.parametrize("width", [35, 3])
def test_word_dedup_matches_brute_force(spark, width):
    rows = make_corpus()
    sequences = [tuple(re.findall(r"[^ \t-\r]+", text or "")) for _, text in rows]
    expected = []
    for (doc_id, _), sequence, flags in zip(
        rows, sequences, removal_flags(sequences, width)
    ):
        kept_text = " ".join(
            word for word, is_removed in zip(sequence, flags) if not is_removed
        )
        expected.append(
            (doc_id, kept_text, len(sequence), sum(flags), flags_to_spans(flags))
        )
    actual = remove_repeated_words(
        documents(spark, rows), width, bucket_bytes=8000
    ).collect()
    assert to_sorted_tuples(
        (
            r.doc_id,
            r.kept_text,
            r.n_words,
            r.n_removed,
            list(map(tuple, r.removed_spans)),
        )
        for r in actual
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("width", [200, 11])
def test_byte_dedup_matches_brute_force(spark, width):
    rows = make_corpus()
    sequences = [(text or "").encode() for _, text in rows]
    expected = []
    for (doc_id, _), sequence, flags in zip(
        rows, sequences, removal_flags(sequences, width)
    ):
        kept_bytes = bytes(
            byte for byte, is_removed in zip(sequence, flags) if not is_removed
        )
        expected.append(
            (doc_id, kept_bytes, len(sequence), sum(flags), flags_to_spans(flags))
        )
    actual = remove_repeated_bytes(
        documents(spark, rows), width, bucket_bytes=8000
    ).collect()
    assert to_sorted_tuples(
        (
            r.doc_id,
            bytes(r.kept_bytes),
            r.n_bytes,
            r.n_removed,
            list(map(tuple, r.removed_spans)),
        )
        for r in actual
    ) == to_sorted_tuples(expected)


def test_detects_repeat_across_slice_boundary_in_long_text(spark):
    text = generate_text("long", 600_000)
    words = text.split()
    boundary = 2**19
    excerpt = text.encode()[boundary - 150 : boundary + 150].decode(errors="ignore")
    docs_df = documents(
        spark, [(1, text), (2, " ".join(words[boundary - 20 : boundary + 20]))]
    )
    spans = remove_repeated_words(docs_df).filter("doc_id = 1").first().removed_spans
    assert list(map(tuple, spans)) == [(boundary - 20, boundary + 20)]
    result_df = remove_repeated_bytes(documents(spark, [(1, text), (2, excerpt)]))
    assert [row[0] for row in result_df.select("n_removed").collect()] == [
        len(excerpt.encode())
    ] * 2


def test_kept_text_drops_partial_utf8_character(spark):
    # The two accented letters share their first UTF-8 byte, so it is part of the repeated span.
    docs_df = documents(spark, [(1, "<abcdefghé>"), (2, "(abcdefghè)")])
    row = remove_repeated_bytes(docs_df, 8).filter("doc_id = 1").first()
    assert (bytes(row.kept_bytes), row.kept_text) == (b"<\xa9>", "<>")


@pytest.mark.parametrize(
    "windows", [substring_dedup.word_window_config(35), byte_window_config(200)]
)
def test_frequent_passage_does_not_skew_buckets(spark, windows):
    passage = generate_text("everywhere", 30)
    rows = [
        (n, f"{generate_text(n, 12)} {passage} {generate_text(f'end {n}', 12)}")
        for n in range(4000)
    ]
    rows += [(n, generate_text("copy", 54)) for n in range(4000, 6000)]
    texts_df = select_keyed_texts(documents(spark, rows)).withColumn("start", lit(0))
    super_kmers_df = minimisers.super_kmers(
        texts_df, windows, 2**16, frequent_count=100
    )
    bucket_sizes_df = super_kmers_df.groupBy("bucket").agg(
        F.sum(length("parcel")).alias("size")
    )
    max_size, mean_size = bucket_sizes_df.agg(F.max("size"), avg("size")).first()
    assert max_size < 3 * mean_size


def test_skewed_minimiser_is_repartitioned_with_longer_ngrams(spark, monkeypatch):
    ngram_sizes = []
    original_super_kmers = minimisers.super_kmers

    def spy_super_kmers(texts, windows, *args):
        ngram_sizes.append(windows.gram)
        return original_super_kmers(texts, windows, *args)

    monkeypatch.setattr(minimisers, "super_kmers", spy_super_kmers)
    passage = generate_text("everywhere", 30).encode()
    rows = [
        (n, f"{generate_text(n, 12)}{n:03}{passage.decode()}{n:03}") for n in range(200)
    ]
    sequences = [text.encode() for _, text in rows]
    result_df = remove_repeated_bytes(
        documents(spark, rows), bucket_bytes=2**15
    ).orderBy("doc_id")
    spans = [list(map(tuple, row.removed_spans)) for row in result_df.collect()]
    assert spans == list(map(flags_to_spans, removal_flags(sequences, 200)))
    assert ngram_sizes == [16, 64, 200]


def test_words_are_compared_exactly_when_fingerprints_collide(monkeypatch):
    monkeypatch.setattr(
        arrays, "hash_windows", lambda codes, _: np.zeros(len(codes), np.uint64)
    )
    texts = pa.array([b"a b c ", b"x y ", b"b c d "])
    flags = substring_dedup.find_repeats(texts, np.array([2, 1, 2]), 2)
    assert flags.tolist() == [False, True, False, True, False]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"abaababaab" * 2]), min_size=1
    ),
    st.integers(1, 40),
    st.integers(1, 3),
)
def test_two_stage_sorting_orders_suffixes(fragments, depth, stride):
    text = b"".join(fragments)
    padded = text + b"\x00\xff" + bytes(depth + suffix_sorting.PADDING)
    data = np.frombuffer(padded, np.uint8)
    starts = np.arange(0, len(text), stride)
    suffix_array = suffix_sorting.build_suffix_array(data, starts, depth)
    prefixes = [padded[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(starts) and prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert (
        suffix_sorting.build_lcp_array(data, suffix_array, depth).tolist()
        == expected_lcp
    )
