"""Test near-duplicate groups and SuperMinHash signatures against brute-force references."""

import itertools
import random

import numpy as np
import pytest

from plaintscope.llm import arrays
from plaintscope.llm.components import connected_components
from plaintscope.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from plaintscope.llm.superminhash import compute_signatures
from tests.llm.samples import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    words,
)


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return {tuple(tokens[start : start + width]) for start in starts}


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_duplicate_groups(rows, width):
    sets = [shingles(text, width) for _, text in rows]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(rows)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    for i, group in reference_connected_components(range(len(rows)), edges).items():
        min_id = min({rows[member][0] for member in group} - {None}, default=None)
        yield rows[i][0], len(sets[i]), min_id, rows[i][0] == min_id


def make_corpus():
    rng = random.Random(3)
    texts = []
    # Generate variants above and below the similarity threshold so that many fail
    # verification against their bucket's pivot.
    for variant in range(150):
        edited = words("base", 100)
        for i in rng.sample(range(0, 100, 5), rng.randint(3, 12)):
            edited[i] = f"edit{i}-{rng.randint(0, 1)}"
        texts.append(" ".join(edited))
    chain = words("chain", 400)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_text('boilerplate', 40)} {generate_text(n, n % 20 + 1)}"
        for n in range(80)
    ]
    texts += ["a b c d e", "A B\tc  d\ne f", "One", "one", "É x", "é x"] + [
        generate_text("copy", 50)
    ] * 30
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, generate_text("copy", 50)),
        (-5, generate_text("long", 120_000)),
        *make_edge_case_rows(),
    ]


def test_groups_match_brute_force(spark):
    rows = make_corpus()
    config = SimilarityConfig(shingle_words=2, block_shingles=1500)
    groups_df = find_near_duplicate_groups(documents(spark, rows), config).drop(
        "kept_key"
    )
    assert to_sorted_tuples(groups_df.collect()) == to_sorted_tuples(
        brute_force_duplicate_groups(rows, 2)
    )


def reference_signature(elements, size):
    """Compute a signature from each element's full permutation, without early termination."""
    signature = [2**64 - 1] * size
    for element in elements:
        draws = arrays.mix64(
            element + np.arange(1, size + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
        )
        slots = list(range(size))
        for rank, draw in enumerate(draws.tolist()):
            swap_index = rank + ((draw >> 32) * (size - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], (rank << 32) + draw % 2**32
            )
    return signature


def test_early_termination_does_not_change_signatures():
    rng = np.random.default_rng(0)
    sets = [rng.integers(0, 2**64, count, np.uint64) for count in (1, 0, 2, 30, 700)]
    assert compute_signatures(sets, 64).tolist() == [
        reference_signature(elements, 64) for elements in sets
    ]


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(0, 2**64, (1000, 40), np.uint64)
    matches = compute_signatures(list(unions[:, :30]), 200) == compute_signatures(
        list(unions[:, 10:]), 200
    )
    estimates = matches.mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 200


def test_connected_components_on_graph_too_large_for_one_task(spark, as_if_large):
    random_nodes = random.Random(0).sample(range(1000, 2000), 150)
    edges = [(n, n + 1) for n in range(150)] + list(itertools.pairwise(random_nodes))
    edges += [(9999, leaf) for leaf in range(3000, 3150)]
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), task_edges=100
    )
    expected = reference_connected_components(itertools.chain(*edges), edges)
    assert dict(result_df.collect()) == {
        node: min(group) for node, group in expected.items()
    }
