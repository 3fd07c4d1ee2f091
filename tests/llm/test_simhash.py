import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_data_dir,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    setting,
)
from yearbook.llm import components, jobs
from yearbook.llm.components import connected_components
from yearbook.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_edges,
)


def plain_fingerprint(text):
    normalized = "".join(
        char.lower() if "A" <= char <= "Z" else " " if "\t" <= char <= "\r" else char
        for char in text or ""
    )
    words = [word for word in normalized.split(" ") if word]
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bit_columns = zip(
        *(
            f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}"
            for shingle in shingles
        )
    )
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns),
        2,
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_components(edges):
    groups = {}
    for a, b in edges:
        merged = groups.get(a, frozenset([a])) | groups.get(b, frozenset([b]))
        groups |= dict.fromkeys(merged, merged)
    return {group for group in groups.values() if len(group) > 1}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_job_matches_brute_force_pairwise_comparison(spark):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_table_rows("sf0.01", "documents")
    }
    groups = reference_components(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    )
    component_ids = {member: min(group) for group in groups for member in group}
    assert groups
    expected = [
        (i, f"{fingerprint:016x}", component_ids.get(i, i))
        for i, fingerprint in fingerprints.items()
    ]
    assert_same_rows(jobs.near_duplicates(spark, get_data_dir("sf0.01")), expected)


@pytest.mark.parametrize(
    ("max_distance", "crowd_size"),
    [(0, 256), (1, 256), (2, 256), (2, 3), (3, 256), (3, 12)],
)
def test_edges_match_near_duplicate_pairs_or_preserve_connectivity(
    spark, max_distance, crowd_size
):
    rng = random.Random(max_distance)
    fingerprints = set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))):
        flippable_bits = [0, 31, 32, 63, *rng.sample(range(64), 30)]
        fingerprints |= {
            to_signed_int64(
                centre
                ^ sum(
                    {1 << bit for bit in rng.sample(flippable_bits, rng.randint(1, 6))}
                )
            )
            for _ in range(70)
        }
    near_pairs = {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    }
    df = frame(
        spark, "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
    )
    edges = set(
        map(
            frozenset,
            collect_sorted_rows(near_duplicate_edges(df, max_distance, crowd_size)),
        )
    )
    assert edges == near_pairs if crowd_size == 256 else edges <= near_pairs
    assert reference_components(edges) == reference_components(near_pairs)


def test_connected_components_on_long_path_star_and_disjoint_pairs(
    spark, many_partitions
):
    edges = [(i, i + 1) for i in range(400)] + [(-1, -i) for i in range(2, 700)]
    edges += [(i, i + 1) for i in range(1000, 1100, 2)] + [(5, 5), (1, 0), (None, 3)]
    nodes_by_component = {}
    for node, component in collect_sorted_rows(
        connected_components(frame(spark, "a bigint, b bigint", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, reference_components(edges[:-1]))
    )


def test_groups_edge_case_rows(spark):
    result = near_duplicate_groups(
        with_conflicting_columns(
            create_documents_df(
                spark, [*EDGE_CASE_ROWS, (None, "THE same\trow comes twice.")]
            )
        )
    )
    component_ids = [1, 1, 1, 4, 5, 6, 6, 7, 7, None]
    expected = [
        (i, to_signed_int64(plain_fingerprint(text)), component_id)
        for (i, text), component_id in zip(EDGE_CASE_ROWS, component_ids)
    ]
    assert_same_rows(result, [*expected, (None, *expected[5][1:])])


def test_deduplication_keeps_one_row_per_group(spark):
    original = generate_text(3000, seed=2)
    duplicates = [(20 + i, original) for i in range(50)] + [
        (19, original + " more"),
        (None, original),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS + duplicates)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (None,),
        (1,),
        (4,),
        (5,),
        (6,),
        (7,),
        (7,),
        (19,),
    ]


def test_groups_corpus_skewed_by_exact_and_near_duplicates(spark, many_partitions):
    base_words = generate_text(400, seed=4).split()
    near_duplicates = [
        " ".join([*base_words[: i % 400], f"v{i}", *base_words[i % 400 :]])
        for i in range(600)
    ]
    texts = (
        ["The one boilerplate page."] * 600
        + near_duplicates
        + [generate_text(30, seed) for seed in range(600)]
    )
    fingerprints = list(map(plain_fingerprint, texts))
    groups = reference_components(
        pair
        for pair in combinations(set(fingerprints), 2)
        if hamming_distance(*pair) <= 2
    )
    component_ids = {
        fingerprint: min(map(fingerprints.index, group))
        for group in groups
        for fingerprint in group
    }
    result = near_duplicate_groups(create_documents_df(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert max(map(len, groups)) > 20
    assert_same_rows(
        result,
        [
            (i, component_ids.get(fingerprint, fingerprints.index(fingerprint)))
            for i, fingerprint in enumerate(fingerprints)
        ],
    )


def test_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_rejects_max_distance_above_three(spark):
    with pytest.raises(ValueError, match="from 0 to 3"):
        near_duplicate_edges(frame(spark, "fingerprint bigint", []), 4)


def test_star_graph_converges_in_two_iterations_with_one_edge_per_chunk(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "_BATCHES_PER_CHUNK", 1)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 1):
        components_df = connected_components(
            spark.range(1, 300).selectExpr("0L AS a", "id AS b")
        )
    # Each iteration after the first adds a join.
    assert get_physical_plan(components_df).count("Join") == 1
    assert collect_sorted_rows(
        components_df.groupBy("component").count().select("count")
    ) == [(300,)]
