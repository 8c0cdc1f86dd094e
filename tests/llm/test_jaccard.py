import random
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crewgauge.llm import queries
from crewgauge.llm.components import connected_components
from crewgauge.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from crewgauge.llm.prefixes import SimilarityConfig, frequency_levels
from crewgauge.llm.shingles import mix_hashes
from tests.builders import frame
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    WORD,
    collect_by_doc_id,
    documents,
    random_text,
    sample_texts,
    with_conflicting_columns,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text):
    words = WORD.findall((text or "").translate(ASCII_LOWERCASE_TABLE))
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def brute_force_similar_pairs(texts):
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    overlaps = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(sorted(shingles), 2)
    }
    return {
        (a, b): n
        for (a, b), n in overlaps.items()
        if n and 100 * n >= 80 * (len(shingles[a]) + len(shingles[b]) - n)
    }


def brute_force_groups(texts):
    component_ids = {doc_id: doc_id for doc_id in texts}
    edges = brute_force_similar_pairs(texts)
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return {
        doc_id: (len(get_shingles(text)), component_ids[doc_id])
        for doc_id, text in texts.items()
    }


def generate_near_duplicate_texts():
    """Generate dense and sparse clusters, a long chain, a shared passage, many exact duplicates, and pairs at the threshold."""
    rng = random.Random(7)

    def replace_random_words(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = rng.choice(["x", "y"])
        return " ".join(words)

    chain_words = random_text(400, 1).split()
    boundary_words = random_text(14, 2).split()
    texts = [
        replace_random_words(random_text(150, 3), rng.randrange(2)) for _ in range(60)
    ]
    texts += [
        replace_random_words(random_text(120, 4), rng.randrange(1, 5))
        for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{random_text(80, 5)} {random_text(rng.randrange(25), 100 + index)}"
        for index in range(80)
    ]
    texts += [" ".join(boundary_words[:length]) for length in (14, 12, 9, 5, 4, 3)] + [
        "A b",
        "a\tB",
        "É",
        "é",
        "a b a",
    ]
    texts += [random_text(60, 6)] * 200 + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    return texts


def test_sample_matches_brute_force(spark, sample_folder):
    actual = collect_by_doc_id(
        queries.query_near_duplicates(spark, sample_folder),
        "n_shingles",
        "component_id",
    )
    assert actual == brute_force_groups(sample_texts(sample_folder))


def test_groups_that_span_many_blocks_match_brute_force(spark, no_broadcasts):
    texts = generate_near_duplicate_texts()
    actual_df = find_near_duplicates(
        documents(spark, texts),
        SimilarityConfig(class_limits=(3, 40)),
        block_shingles=3000,
    )
    assert collect_by_doc_id(
        actual_df, "n_shingles", "component_id"
    ) == brute_force_groups(dict(enumerate(texts)))


def test_similarity_join_returns_each_pair_once(spark):
    texts = generate_near_duplicate_texts()
    edges_df, doc_nodes_df = find_similar_pairs(
        documents(spark, texts), block_shingles=5000
    )
    ids_by_node = defaultdict(list)
    for doc_id, node in collect_by_doc_id(doc_nodes_df, "node").items():
        ids_by_node[node].append(doc_id)
    actual = [
        (*sorted((a, b)), n)
        for src, dst, n in edges_df.collect()
        for a in ids_by_node[src]
        for b in ids_by_node[dst]
    ]
    duplicate_pairs = {
        pair
        for doc_ids in ids_by_node.values()
        for pair in combinations(sorted(doc_ids), 2)
    }
    expected = [
        (*pair, n)
        for pair, n in brute_force_similar_pairs(dict(enumerate(texts))).items()
        if pair not in duplicate_pairs
    ]
    assert sorted(actual) == expected


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.integers(1, 300),
    st.sampled_from([30, 50, 80, 95, 100]),
    st.integers(0, 2**32),
    st.sampled_from([4, 100, 5000]),
)
def test_sets_at_the_threshold_share_a_signature(
    overlap, threshold_pct, seed, max_frequency
):
    rng = np.random.default_rng(seed)
    config = SimilarityConfig(threshold_pct)
    union_size = 100 * overlap // threshold_pct
    tokens = mix_hashes(rng.permutation(union_size).astype(np.uint64) + np.uint64(seed))
    # Tokens outside the intersection sort first, which is the worst case for prefix filtering.
    levels = np.sort(frequency_levels(rng.integers(2, max_frequency, union_size)))
    membership = np.concatenate(
        [rng.random(union_size - overlap) < rng.random(), np.full(overlap, 2)]
    )
    left, right = (
        config.signatures(
            tokens[membership != excluded], levels[membership != excluded]
        )
        for excluded in (0, 1)
    )
    assert len(np.intersect1d(left, right))


def test_combination_signatures_reduce_candidates_for_frequent_tokens():
    rng = np.random.default_rng(0)
    token_sets = [
        mix_hashes(rng.choice(2000, 100, replace=False).astype(np.uint64))
        for _ in range(100)
    ]

    def count_candidate_pairs(config):
        signature_sets = [
            set(config.signatures(tokens, frequency_levels(np.full(100, 5000))))
            for tokens in token_sets
        ]
        return sum(
            bool(left & right) for left, right in combinations(signature_sets, 2)
        )

    assert 20 * count_candidate_pairs(SimilarityConfig()) < count_candidate_pairs(
        SimilarityConfig(class_limits=())
    )


def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (7, 7),
        (500, 500),
    ]
    roots = dict(connected_components(frame(spark, "a long, b long", *edges)).collect())
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 900], 100
    )


def test_keeps_one_row_per_group_and_preserves_all_columns(spark):
    long_text = random_text(150_000, 1)
    duplicate_text = random_text(50, 2)
    rows = [
        (9, long_text),
        (8, long_text + " more"),
        (1, duplicate_text),
        (1, duplicate_text),
        (None, duplicate_text),
        (1, "own"),
        (None, "lone"),
        (2, ""),
        (3, None),
    ]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "node", "bundle", "kept", "signatures"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [*rows[1:3], *rows[5:]]
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    actual = collect_by_doc_id(
        find_near_duplicates(documents(spark, texts)), "n_shingles", "component_id"
    )
    assert actual == {doc_id: (0, doc_id) for doc_id in range(len(texts))}
