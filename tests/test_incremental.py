from collections import Counter
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

from linkscope.jobs.components import label_table, merge_edges, update_labels
from linkscope.limits import BUCKET_ROWS
from linkscope.operators.graph.incremental import classify_edges, compute_daily_growth
from linkscope.operators.rows import create_local_df
from linkscope.storage.scratch import store
from tests.support import (
    NOON,
    make_edge_case_graph,
    edge_table,
    rows,
    table,
    reference_labels,
)


def test_incremental_merge_matches_full_recompute(spark, tmp_path, either_plan):
    edges = make_edge_case_graph(2)
    labels = label_table(spark, str(tmp_path))
    for start in range(3):
        merge_edges(labels, edge_table(spark, edges[start::3]))
    assert rows(labels.read()) == sorted(reference_labels(edges).items())


def test_merge_reports_changes_and_is_idempotent(spark, tmp_path):
    edge_table(spark, [(5, 6), (7, 8), (20, 21)]).write.parquet(f"{tmp_path}/base")
    edge_table(spark, [(6, 7), (8, 2), (30, 30), (None, 1)]).write.parquet(
        f"{tmp_path}/new"
    )
    update_labels(spark, f"{tmp_path}/base", f"{tmp_path}/labels")

    assert rows(update_labels(spark, f"{tmp_path}/new", f"{tmp_path}/labels")) == [
        (2, None, 2, "inserted"),
        (5, 5, 2, "updated"),
        (6, 5, 2, "updated"),
        (7, 7, 2, "updated"),
        (8, 7, 2, "updated"),
        (20, 20, 20, "unchanged"),
        (21, 20, 20, "unchanged"),
        (30, None, 30, "inserted"),
    ]
    history_count = label_table(spark, f"{tmp_path}/labels").history().count()
    rerun_changes = update_labels(spark, f"{tmp_path}/new", f"{tmp_path}/labels")
    assert rows(rerun_changes.select("change").distinct()) == [("unchanged",)]
    assert label_table(spark, f"{tmp_path}/labels").history().count() == history_count


def test_merge_bytes_read_scale_with_batch_size_not_table_size(
    spark, tmp_path, configure, monkeypatch
):
    def measure_bytes_read(num_nodes):
        labels = label_table(spark, f"{tmp_path}/{num_nodes}")
        scanned_files = set()
        in_largest = f"node >= {2 * num_nodes // 3}"
        labels.upsert(
            spark.range(num_nodes).selectExpr(
                "id AS node", f"if({in_largest}, 0, id - id % 4) AS component"
            )
        )

        def spy_scan(*args, original=labels._scan):
            scanned_files.update((scanned_df := original(*args)).inputFiles())
            return scanned_df

        monkeypatch.setattr(labels, "_scan", spy_scan)
        merge_edges(labels, edge_table(spark, [(41, num_nodes - 1), (81, -5)]))
        changed_df = (
            label_table(spark, f"{tmp_path}/{num_nodes}")
            .read()
            .filter(f"NOT {in_largest} AND component < node - 3")
        )
        assert rows(changed_df) == [(node, 0) for node in range(40, 44)] + [
            (node, -5) for node in range(80, 84)
        ]
        return sum(Path(urlparse(uri).path).stat().st_size for uri in scanned_files)

    configure({BUCKET_ROWS.key: 3000})
    assert 0 < measure_bytes_read(240_000) < 2 * measure_bytes_read(30_000)


def test_edges_are_classified_against_stored_labels(spark, either_plan):
    label_rows = [(1, 1), (2, 1), (3, 3), (4, 3), (5, 3)]
    labels = store(create_local_df(spark, label_rows, "node BIGINT, component BIGINT"))
    edges = edge_table(spark, [(1, 2), (2, 3), (2, 9), (None, 3)])
    assert rows(classify_edges(labels, edges)) == [
        (1, 2, 1, 1, "connected"),
        (2, 3, 1, 3, "bridge"),
        (2, 9, 1, None, "new_node"),
        (None, 3, None, 3, "invalid"),
    ]


def test_daily_growth_spans_multiple_batches_of_days(spark):
    base = [(10, 11), (20, 21), (21, 22), (30, 30), (None, 4)]
    dated_edges = [(day, 3 * day, 3 * day + 9 - day % 5) for day in range(0, 70, 2)]
    dated_edges += [(5, 10, 11), (7, 77, 77), (68, 0, 9), (41, None, 3)]
    end_of_day = NOON + timedelta(hours=11, minutes=59)
    arrivals = [
        {"src": src, "dst": dst, "seen_at": end_of_day + timedelta(days=day)}
        for day, src, dst in dated_edges
    ]

    expected = []
    for cutoff in sorted({day for day, src, _ in dated_edges if src is not None}):
        sizes = Counter(
            reference_labels(
                base + [(src, dst) for day, src, dst in dated_edges if day <= cutoff]
            ).values()
        )
        expected.append(
            (
                NOON.date() + timedelta(days=cutoff),
                sizes.total(),
                len(sizes),
                max(sizes.values()),
            )
        )
    assert (
        rows(
            compute_daily_growth(
                edge_table(spark, base), table(spark, "edge_arrivals", arrivals)
            )
        )
        == expected
    )


def test_daily_growth_is_empty_without_arrivals(spark):
    assert (
        rows(
            compute_daily_growth(
                edge_table(spark, [(1, 2)]), table(spark, "edge_arrivals", [])
            )
        )
        == []
    )
