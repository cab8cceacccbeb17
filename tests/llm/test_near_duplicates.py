import random
from itertools import combinations

import numpy as np
import pytest

from loanloom.llm.components import EDGE_SCHEMA, connected_components
from loanloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from loanloom.llm.set_sketch import JointEstimate, merge, sketch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_conflicting_columns_preserved,
    split_on_whitespace,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    get_executed_plan,
    fail_first_task_attempt,
    frame,
    collect_rows,
)

ELEMENTS = np.random.default_rng(0).integers(0, 2**64, 3_000, dtype=np.uint64)


def compute_sketches(*sets: np.ndarray, registers: int = 512) -> np.ndarray:
    return sketch(
        np.concatenate(sets), np.array([len(members) for members in sets]), registers
    )


def find_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    roots = list(range(num_nodes))
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        roots = [min_root if root == max_root else root for root in roots]
    return roots


def brute_force_near_duplicates(texts: list, width: int) -> list[tuple]:
    word_lists = [split_on_whitespace(ascii_lower(text)) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(1, len(words) - width + 1))
            if words
        }
        for words in word_lists
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = find_connected_components(len(texts), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def test_merged_sketches_equal_sketch_of_union():
    sketches = compute_sketches(
        ELEMENTS[:1], ELEMENTS[:2_000], ELEMENTS[:0], ELEMENTS[1_500:]
    )
    assert (merge(sketches) == compute_sketches(ELEMENTS[::-1])[0]).all()


def test_joint_estimate_approximates_jaccard_similarity():
    candidates = [
        ELEMENTS[:1000],
        ELEMENTS[:800],
        ELEMENTS[100:1100],
        ELEMENTS[333:1333],
        ELEMENTS[1000:2000],
    ]
    query_sketch, *candidate_sketches = compute_sketches(ELEMENTS[:1000], *candidates)
    estimate = JointEstimate(
        query_sketch,
        1000,
        np.array(candidate_sketches),
        np.array([len(candidate) for candidate in candidates]),
    )
    assert estimate.similarity() == pytest.approx([1, 0.8, 9 / 11, 0.5, 0], abs=0.06)
    assert estimate.may_reach(0.8, 1e-8).tolist() == [True, True, True, False, False]


def test_finds_connected_components_across_tasks(spark):
    rng = random.Random(3)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((node, 70) for node in range(41, 90)),
        (95, 96),
        (96, 95),
        (99, 99),
    ]
    rng.shuffle(edges)
    components_df = connected_components(
        frame(spark, EDGE_SCHEMA, edges).repartition(4), links_per_task=30
    )
    assert collect_rows(components_df) == [
        (node, root)
        for node, root in enumerate(find_connected_components(100, edges))
        if node != root
    ]


@pytest.mark.parametrize("width, block_size", [(2, 8), (5, 512)])
def test_duplicate_groups_match_brute_force(spark, width, block_size):
    original = prose(1, 40 * width)
    near_threshold = [apply_random_edits(original, i, 2 + i % 4) for i in range(90)]
    chain = [" ".join(prose(2, 200)[8 * i : 8 * i + 100]) for i in range(10)]
    at_threshold = [" ".join(prose(3, length + width - 1)) for length in (10, 8, 6)]
    texts = [
        *near_threshold,
        *chain,
        *at_threshold,
        *EDGE_CASE_TEXTS * 2,
        "WORD",
        "a a",
        "É",
        "é",
        *[chain[4]] * 60,
    ]
    texts += [apply_random_edits(prose(4, 30_000), i, 100) for i in range(2)]
    random.Random(0).shuffle(texts)
    docs_df = fail_first_task_attempt(documents(spark, texts))
    result_df = find_near_duplicates(
        docs_df, SimilarityConfig(width), block_size=block_size
    )
    assert collect_rows(result_df) == brute_force_near_duplicates(texts, width)


def test_keeps_one_row_per_duplicate_group(spark):
    text = " ".join(prose(1, 300))
    rows = [(7, text), (3, apply_random_edits(text.split(), 0, 1)), (None, text)]
    rows += [(5, "b"), (5, "b"), (6, "b"), (6, "c"), (8, None), (9, None)]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(frame(spark, "doc_id long, text string", rows))
    )
    assert collect_rows(deduplicated_df.select("doc_id")) == [
        (3,),
        (5,),
        (8,),
        (9,),
        (None,),
    ]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_deduplicates_without_shuffling_texts_when_ids_are_unique(spark):
    deduplicated_df = drop_near_duplicates(
        frame(spark, "doc_id long, text string", enumerate(["a", "b", "A"]))
    )
    assert collect_rows(deduplicated_df) == [(0, "a"), (1, "b")]
    assert "hashpartitioning" not in get_executed_plan(deduplicated_df)


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
