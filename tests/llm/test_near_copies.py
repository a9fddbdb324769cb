"""Test SimHash deduplication against an all-pairs reference. All short texts are synthetic."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopstrata.llm import queries
from shopstrata.llm.near_copies.covering import (
    find_near_duplicate_edges,
    build_covering_masks,
)
from shopstrata.llm.near_copies.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from shopstrata.operators.relational import create_dataframe
from shopstrata.sources.scratch import Workspace, materialize
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    sample_rows,
    with_clashing_columns,
)
from tests.support.rows import assert_same_rows

LONG = generate_prose("long", 40_000)
TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            LONG,
            LONG + " end",
            generate_prose(1, 50),
            generate_prose(1, 50).upper(),
        ]
    )
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("agreed", [0, 0xFF00FF00FF00FF00])
def test_masks_cover_all_bit_differences_within_radius(radius, agreed):
    masks = build_covering_masks(radius, agreed)
    free_bits = [1 << bit for bit in range(64) if not agreed >> bit & 1]
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations(free_bits, radius)
    )
    assert all((mask & ~agreed).bit_count() >= 0.45 * len(free_bits) for mask in masks)


@pytest.mark.parametrize(("radius", "bucket_limit"), [(2, 512), (2, 8), (3, 512)])
def test_clusters_and_chains_match_all_pairs_reference(spark, radius, bucket_limit):
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    chain_value = rng.getrandbits(64)
    values = []
    for _ in range(300):
        values.append(centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), 3)))
    for step in range(60):
        chain_value ^= sum(
            1 << bit for bit in rng.sample(range(64), radius + (step % 20 == 0))
        )
        values.append(chain_value)
    fingerprints = dict(
        zip(rng.sample(range(-500, 500), len(values)), map(to_signed_int64, values))
    )
    df = create_dataframe(
        spark, list(fingerprints.items()), "doc_id long, fingerprint long"
    )
    groups = cluster_fingerprints(df, radius, bucket_limit).select(
        "doc_id", "component_id"
    )
    assert_same_rows(groups, plain.components(fingerprints, radius).items())


def test_dense_cluster_produces_few_edges_per_node(spark):
    nodes = spark.range(2**12).selectExpr("id fingerprint")
    with Workspace("links") as workspace:
        assert (
            find_near_duplicate_edges(nodes, 2, workspace).count() < 7 * 2**12
        )  # Full graph: 39 per node


def test_groups_edge_case_rows_by_full_text(spark):
    rows = [*TEXTS.items(), (9, TEXTS[9])]
    groups = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, [*rows, (None, "one")]))
    )
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in rows}
    component_ids = plain.components(fingerprints, 2)
    assert (component_ids[2], component_ids[8], component_ids[10]) == (0, 7, 9)
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), component_ids[doc_id])
        for doc_id, _ in rows
    ]
    assert_same_rows(
        groups, [*expected, (None, to_signed_int64(plain.simhash("one")), 3)]
    )


def test_null_id_rows_connect_components_but_duplicate_ids_do_not(spark):
    chain = [(1, 0b0000, 1), (None, 0b0011, 1), (2, 0b1111, 1)]
    expected = [*chain, (2, -1, 2), (3, -2, 2), (None, 0xFF00, None)]
    df = create_dataframe(
        spark, [row[:2] for row in expected], "doc_id long, fingerprint long"
    )
    assert_same_rows(cluster_fingerprints(df, 2), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    unique_rows = [(None, "has no id"), (8, "shares the id of a copy")]
    duplicate_rows = [(9, TEXTS[9]), (4, TEXTS[3]), (None, TEXTS[3]), unique_rows[0]]
    docs = with_clashing_columns(
        documents(spark, [*TEXTS.items(), *unique_rows, *duplicate_rows])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(doc_id, TEXTS[doc_id]) for doc_id in (0, 3, 4, 5, 6, 7, 9)]
    assert_same_rows(deduplicated.select("doc_id", "text"), expected + unique_rows)


def test_deduplication_is_deterministic_regardless_of_row_order(spark):
    tags = F.create_map(F.lit("crawl"), "id").alias("tags")
    input_dfs = (spark.range(0, 5000, 1, 2), spark.range(4999, -1, -1, 7))
    constant_columns = F.lit(1).alias("doc_id"), F.lit("one text").alias("text")
    asc_result, desc_result = (
        drop_near_duplicates(df.select(*constant_columns, tags)).collect()
        for df in input_dfs
    )
    assert len(asc_result) == 1 and asc_result == desc_result


def test_final_plan_scans_documents_once_and_avoids_sort_merge_join(
    spark, sample, capsys
):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    deduplicated = drop_near_duplicates(
        materialize(docs.union(docs.orderBy("doc_id").limit(3)), "docs")
    )
    deduplicated.collect()
    deduplicated.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert (
        final_plan.count("FileScan parquet [doc_id") == 1
        and "SortMergeJoin" not in final_plan
    )


def test_sample_matches_reference(spark, sample):
    texts = sample_rows(sample, "documents", "doc_id", "text")
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in texts}
    component_ids = plain.components(fingerprints, 2)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.near_copies(spark, sample), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
