"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
import re

import pytest
import xxhash

from sojourn.llm import queries, simhash
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_docs_df, make_edge_case_rows, read_sample_rows


def reference_simhash(text: str | None, size: int = 3) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[pos : pos + size]), 42)
        for pos in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_duplicate_groups(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    groups = {}
    for root in sorted(fingerprints):
        queue = [] if root in groups else [root]
        groups.setdefault(root, root)
        for node in queue:
            for candidate in fingerprints.keys() - groups.keys():
                if (
                    fingerprints[node] ^ fingerprints[candidate]
                ).bit_count() <= max_distance:
                    groups[candidate] = root
                    queue.append(candidate)
    return groups


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def make_clustered_fingerprints() -> dict[int, int]:
    """Generate chains with up to six bit flips per step, plus a cluster sharing its low 32 bits."""
    rng, values = random.Random(1), []
    for _ in range(120):
        values.append(rng.getrandbits(64))
        for _ in range(5):
            values.append(
                values[-1]
                ^ sum(1 << n for n in rng.sample(range(64), rng.randint(0, 6)))
            )
    values += [rng.getrandbits(14) << 50 | 12345 for _ in range(100)]
    rng.shuffle(values)
    return dict(enumerate(values))


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(3, 2048), (3, 8), (1, 8), (4, 2048)]
)
def test_groups_match_brute_force(spark, max_distance, cell_size):
    fingerprints = make_clustered_fingerprints()
    rows = [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()]
    fingerprints_df = spark.createDataFrame(rows, "doc_id long, simhash long")
    components_df = simhash.link_fingerprints(fingerprints_df, max_distance, cell_size)
    assert_rows_equal(
        components_df.select("doc_id", "component_id"),
        reference_duplicate_groups(fingerprints, max_distance).items(),
    )


def test_each_half_has_one_home_anchor_and_bounded_replication(spark):
    fingerprints_df = spark.range(200).selectExpr("xxhash64(id) AS simhash")
    replicas = simhash.replicate_to_anchors(fingerprints_df, 3).collect()
    assert len(replicas) <= 34 * 200
    assert sum(replica.is_home for replica in replicas) == 2 * 200
    for replica in replicas:
        half = replica.simhash >> 32 * (replica.anchor >> 32)
        assert ((half ^ replica.anchor) % 2**32).bit_count() <= (
            1 if replica.is_home else 2
        )


def test_skewed_anchor_cost_scales_linearly(spark):
    def measure_replication_factor(n_members: int) -> float:
        skewed_df = spark.range(n_members).selectExpr(
            "id AS node", "xxhash64(id) << 32 AS simhash"
        )
        cell_counts_df = (
            simhash.assign_comparison_cells(skewed_df, 3, cell_size=32)
            .groupBy("cell")
            .count()
        )
        n_replicas, max_cell_size = cell_counts_df.selectExpr(
            "sum(count)", "max(count)"
        ).first()
        assert max_cell_size <= 3 * 32
        return n_replicas / n_members

    # Each fingerprint maps to up to 17 anchors for its distinct half and two for the shared half.
    assert (
        max(measure_replication_factor(1000), measure_replication_factor(4000))
        <= 17 + 2 * 4 + 0.1
    )
    assert (
        max(measure_replication_factor(16_000), measure_replication_factor(64_000))
        <= 17 + 2 * 20
    )


def test_heavily_skewed_anchor_preserves_all_links(spark):
    rng, fingerprints = random.Random(2), {}
    for n in range(0, 1200, 2):
        fingerprints[n] = rng.getrandbits(32) << 32
        fingerprints[n + 1] = fingerprints[n] ^ sum(
            1 << bit for bit in rng.sample(range(30, 64), 2 + n % 3)
        )
    rows = [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()]
    components_df = simhash.link_fingerprints(
        spark.createDataFrame(rows, "doc_id long, simhash long"), 3, 4
    )
    assert_rows_equal(
        components_df.select("doc_id", "component_id"),
        reference_duplicate_groups(fingerprints, 3).items(),
    )


def test_handles_edge_case_rows(spark, either_plan):
    duplicates = [(n, "One text,\tMANY times over") for n in range(40)]
    rows = [
        *(row for row in make_edge_case_rows() if row != (2000, "other")),
        *duplicates,
    ]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    groups = reference_duplicate_groups(
        {n: value for n, value in fingerprints.items() if n is not None}, 3
    )
    expected = [
        (doc_id, to_signed_int64(value), groups.get(doc_id))
        for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(
        simhash.group_near_duplicates(make_docs_df(spark, rows)), expected
    )


def test_duplicate_id_with_different_texts_returns_both_rows(spark):
    result_df = simhash.group_near_duplicates(
        make_docs_df(spark, [(5, "one text"), (5, "another")])
    )
    assert_rows_equal(result_df.select("doc_id", "component_id"), [(5, 5), (5, 5)])


def test_handles_empty_input(spark):
    assert simhash.group_near_duplicates(make_docs_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_sample):
    rows = read_sample_rows(small_sample, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    groups = reference_duplicate_groups(fingerprints, 3)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(queries.simhash_groups(spark, small_sample), expected)
    assert len(set(groups.values())) < len(groups)
