"""Validate every predefined query against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linkscope.plans import (
    components,
    components_sql,
    events,
    events_sql,
    executions,
    executions_sql,
    graph,
    graph_sql,
    runs,
    runs_sql,
)
from tests.comparison import assert_matches_sql
from tests.odd_tables import write_edge_case_tables

SQL_BY_TRANSFORM = {
    components.connected_components: components_sql.COMPONENT_LABELS,
    components.components_iteration_log: components_sql.ITERATION_LOG,
    components.components_step_log: components_sql.STEP_LOG,
    components.components_resume: components_sql.RESUMED_LABELS,
    components.component_spanning_forest: components_sql.SPANNING_FOREST,
    components.component_sizes: components_sql.COMPONENT_SIZES,
    components.graph_summary: components_sql.GRAPH_SUMMARY,
    components.components_with_isolated_nodes: components_sql.LABELS_WITH_ISOLATED_NODES,
    components.largest_component_edges: components_sql.LARGEST_COMPONENT_EDGES,
    components.same_component_lookup: components_sql.ARRIVAL_CLASSIFICATIONS,
    components.components_incremental_merge: components_sql.MERGED_LABELS,
    components.components_edge_expiry: components_sql.LABELS_AFTER_EXPIRY,
    components.components_without_hubs: components_sql.LABELS_WITHOUT_HUBS,
    components.component_growth_by_day: components_sql.GROWTH_BY_DAY,
    components.copurchase_components: components_sql.COPURCHASE_COMPONENTS,
    graph.symmetrize_edges: graph_sql.SYMMETRIC_EDGES,
    graph.adjacency_lists: graph_sql.ADJACENCY_LISTS,
    graph.adjacency_pages: graph_sql.ADJACENCY_PAGES,
    graph.min_neighbor: graph_sql.MIN_NEIGHBORS,
    graph.propagate_min: graph_sql.PROPAGATED_PAIRS,
    graph.propagate_sorted: graph_sql.PROPAGATED_PAIRS,
    graph.propagate_array: graph_sql.PROPAGATED_PAIRS,
    graph.dedup_pairs: graph_sql.PAIR_COUNTS,
    graph.count_new_pairs: graph_sql.NEW_PAIR_COUNT,
    graph.degree_distribution: graph_sql.DEGREE_DISTRIBUTION,
    graph.approx_hub_nodes: graph_sql.HUB_NODES,
    graph.edge_file_audit: graph_sql.EDGE_FILE_AUDIT,
    graph.write_edge_list: graph_sql.PAIR_COUNTS,
    events.event_kind_fields: events_sql.POPULATED_FIELDS,
    events.event_jobs: events_sql.FINISHED_JOBS,
    events.job_properties: events_sql.JOB_PROPERTIES,
    events.job_property_table: events_sql.PROPERTY_SETTINGS,
    events.job_stages: events_sql.PLANNED_STAGES,
    events.event_stages: events_sql.STAGE_ATTEMPTS,
    events.stage_rdds: events_sql.STAGE_RDDS,
    events.event_tasks: events_sql.ENDED_TASKS,
    events.task_accumulables: events_sql.TASK_ACCUMULABLES,
    events.stage_metric_totals: events_sql.STAGE_METRIC_TOTALS,
    events.attribute_inputs: events_sql.JOB_INPUTS,
    events.event_log_audit: events_sql.EVENT_LOG_AUDIT,
    events.rdd_lineage_sources: events_sql.RDD_SOURCES,
    executions.read_event_tables: executions_sql.STAGE_DETAILS,
    executions.label_variants: executions_sql.VARIANT_LABELS,
    executions.relative_job_durations: executions_sql.RELATIVE_JOBS,
    executions.relative_stage_durations: executions_sql.RELATIVE_STAGES,
    executions.relative_task_durations: executions_sql.RELATIVE_TASKS,
    executions.input_cost_totals: executions_sql.INPUT_COSTS,
    executions.stage_task_skew: executions_sql.STAGE_SKEW,
    executions.peak_task_concurrency: executions_sql.PEAK_CONCURRENCY,
    executions.job_wait_times: executions_sql.JOB_WAITS,
    executions.job_critical_path: executions_sql.CRITICAL_PATHS,
    runs.write_run_log: runs_sql.WRITTEN_RUN_LOG,
    runs.step_durations: runs_sql.STEP_DURATIONS,
    runs.graph_params: runs_sql.GRAPH_PARAMS,
    runs.run_totals: runs_sql.RUN_TOTALS,
    runs.iteration_profile: runs_sql.ITERATION_PROFILE,
    runs.step_profile: runs_sql.STEP_PROFILE,
    runs.average_replicates: runs_sql.REPLICATE_MEANS,
    runs.pairwise_ratios: runs_sql.DENSITY_RATIOS,
    runs.pivot_durations: runs_sql.DENSITY_PIVOT,
    runs.shuffle_cardinality: runs_sql.SHUFFLE_CARDINALITY,
    runs.run_log_audit: runs_sql.RUN_AUDIT,
    runs.trace_agreement: runs_sql.TRACE_AGREEMENT,
    runs.scaling_fit_per_run: runs_sql.RUN_SLOWDOWNS,
    runs.groupby_cost_fit: runs_sql.GROUPING_COSTS,
    runs.reducer_study: runs_sql.REDUCER_COMPARISON,
    runs.density_study: runs_sql.DENSITY_LINES,
    runs.dedup_method_study: runs_sql.DEDUP_COMPARISON,
    runs.api_scaling_study: runs_sql.SCALING_LINES,
    runs.core_count_study: runs_sql.CORE_SPEEDUPS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since a single comparison leaves most cores idle."""
    data_dirs = {
        "given tables": data_dir,
        "odd rows": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
    }

    def compare(query, tables):
        assert_matches_sql(
            query(spark, data_dirs[tables]), SQL_BY_TRANSFORM[query], data_dirs[tables]
        )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            test.name: pool.submit(compare, **test.callspec.params)
            for test in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given tables", "odd rows"])
@pytest.mark.parametrize("query", SQL_BY_TRANSFORM, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, comparisons, query, tables):
    comparisons[request.node.name].result()
