import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tallyhouse.llm import jobs, sql
from tallyhouse.llm.components import merge_clusters
from tallyhouse.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from tallyhouse.llm.partenum import sign_cores
from tests.llm.samples import EDGE_CASE_TEXTS, documents
from tests.support import (
    SAMPLE_DIR,
    assert_matches_sql,
    assert_rows,
    collect_multiset,
    make_df,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_jaccard_join(texts: list, threshold: float, width: int) -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]
    components = find_connected_components(range(len(shingle_sets)), edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return [
        (i, len(shingle_set), components[i], degrees[i])
        for i, shingle_set in enumerate(shingle_sets)
    ]


def make_near_duplicate_corpus() -> list:
    """Generate sliding-window chains, near and exact duplicates, and boilerplate-heavy texts."""
    rng = random.Random(5)

    def generate_words(count: int) -> list[str]:
        return [f"w{rng.randrange(10**6)}" for _ in range(count)]

    def replace_random_words(words: list[str], count: int) -> list[str]:
        positions = rng.sample(range(len(words)), count)
        return [
            generate_words(1)[0] if i in positions else word
            for i, word in enumerate(words)
        ]

    texts, original, boilerplate, suffixes = (
        [],
        generate_words(90),
        generate_words(30),
        [generate_words(12) for _ in range(6)],
    )
    for length in (6, 11, 40, 80, 300):
        source_words = generate_words(4 * length)
        texts += [
            source_words[i : i + length] for i in range(0, length, max(length // 12, 1))
        ]
    texts += [replace_random_words(original, rng.randint(0, 4)) for _ in range(60)]
    texts += [
        boilerplate + rng.choice(suffixes)[: rng.randint(0, 12)] + generate_words(n % 5)
        for n in range(60)
    ]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["A b", "a  B", "É", "é"]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", [*map(Fraction, ["3/4", "1/2", "9/10", "1"])])
def test_sets_at_the_threshold_share_a_signature(threshold):
    rng, rows = random.Random(1), []

    def generate_elements(count: int) -> list[int]:
        hashes = [rng.randrange(-(2**59), 2**59) for _ in range(count)]
        return [shingle_hash << 4 | rng.choice([2, 3, 15]) for shingle_hash in hashes]

    for n_shared in [*range(1, 120)] * 12:
        shared = generate_elements(n_shared)
        max_distance = int(n_shared / threshold) - n_shared
        n_left_only = rng.choice([0, max_distance, rng.randint(0, max_distance)])
        for n_unshared in (n_left_only, max_distance - n_left_only):
            core = shared + generate_elements(
                rng.choice([n_unshared, rng.randint(0, n_unshared)])
            )
            rows.append(
                {"doc_id": len(rows), "size": n_shared + n_unshared, "core": core}
            )
    signatures = defaultdict(set)
    for row in pa.table(
        sign_cores(pa.RecordBatch.from_pylist(rows), threshold)
    ).to_pylist():
        signatures[row["doc_id"]].add(row["signature"])
    assert all(signatures[i] & signatures[i + 1] for i in range(0, len(rows), 2))


def test_groups_match_brute_force_when_clusters_span_many_blocks(spark, at_scale):
    texts = make_near_duplicate_corpus()
    expected = brute_force_jaccard_join(texts, 0.75, 5)
    assert max(Counter(component for _, _, component, _ in expected).values()) > 20
    groups_df = near_duplicate_groups(
        documents(spark, texts), block_size=3, count_links=True
    )
    assert_rows(groups_df, expected)


def test_groups_match_brute_force_with_custom_threshold_and_width(spark):
    texts = make_near_duplicate_corpus()
    groups_df = near_duplicate_groups(documents(spark, texts), threshold=0.875, width=2)
    assert_rows(
        groups_df, [row[:3] for row in brute_force_jaccard_join(texts, 0.875, 2)]
    )


def test_job_matches_sql(spark):
    actual = jobs.near_duplicate_groups(spark, SAMPLE_DIR).toArrow()
    assert_matches_sql(actual, sql.NEAR_DUPLICATE_GROUPS, SAMPLE_DIR)


def test_drop_near_duplicates_handles_extreme_duplicate_and_null_ids(spark):
    text = "one two three four five six"
    other_text = "something else"
    min_id = -(2**63)
    doc_ids = [2**63 - 1, min_id, min_id, None, None, 7, 7, 8, 9]
    docs_df = documents(
        spark, [text, text, text, text, text, text, other_text, None, None], doc_ids
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [
            (min_id, text),
            (None, text),
            (None, text),
            (7, text),
            (7, other_text),
            (8, None),
            (9, None),
        ]
    )


def test_merge_clusters_handles_path_and_star_graphs_exceeding_task_limit(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(500, n) for n in range(100, 150)]
        + [(600, 601)]
    )
    memberships = [(node, min(edge)) for edge in edges for node in edge]
    components_df = merge_clusters(
        make_df(spark, "node long, cluster long", memberships), links_per_task=25
    )
    assert_rows(
        components_df,
        find_connected_components({node for node, _ in memberships}, edges).items(),
    )
