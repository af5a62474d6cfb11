"""Reference DuckDB SQL for the queries in ``components``.

Labels are computed by propagating the minimum id along edges, sharing no logic with the operators.
"""

from linkscope.plans.graph_sql import (
    EDGES_CTE,
    FILE_EDGES_CTES,
    FILE_HEADERS_CTE,
    NEIGHBORS_CTES,
)


def build_labels_ctes(name: str, edges_sql: str) -> str:
    """Build CTEs defining ``name(graph, node, component)`` from a query that returns graph, src and dst."""
    return f"""
{name}_edges(graph, src, dst) AS ({edges_sql}),
{name}_links AS MATERIALIZED (FROM {name}_edges UNION SELECT graph, dst, src FROM {name}_edges),
{name}(graph, node, component) USING KEY (graph, node) AS (
    SELECT DISTINCT graph, src, src FROM {name}_links
    UNION ALL
    SELECT link.graph, link.dst, min(changed.component)
    FROM {name} AS changed
    JOIN {name}_links AS link ON link.graph = changed.graph AND link.src = changed.node
    JOIN recurring.{name} AS known ON known.graph = link.graph AND known.node = link.dst
    WHERE changed.component < known.component
    GROUP BY link.graph, link.dst)"""


def build_trace_ctes(edges_sql: str, graphs_sql: str) -> str:
    """Build CTEs for the ``pairs`` after each iteration and the per-iteration counts (``iterations``)."""
    return f"""
pairs(graph, src, dst, loop_counter, new_copies, copies) AS (
    SELECT *, 0, 1::BIGINT, 1::BIGINT FROM ({edges_sql})
    UNION ALL
    SELECT graph, if(place = 1, node, neighbor), smallest, loop_counter + 1,
           count(*) FILTER (place > 1), count(*)
    FROM (
        SELECT *, min(neighbor) OVER (PARTITION BY graph, node) AS smallest,
               row_number() OVER (PARTITION BY graph, node ORDER BY neighbor) AS place
        FROM (
            SELECT graph, loop_counter, unnest([src, dst]) AS node, unnest([dst, src]) AS neighbor
            FROM (FROM pairs QUALIFY sum(new_copies) OVER (PARTITION BY graph) > 0)))
    WHERE smallest < node GROUP BY ALL),
iterations AS (
    SELECT graph, loop_counter, sum(new_copies)::BIGINT AS accum, count(src) AS length,
           sum(copies)::BIGINT AS emitted
    FROM (FROM pairs WHERE loop_counter > 0 UNION ALL SELECT *, NULL, NULL, 1, 0, 0 FROM ({graphs_sql}))
    GROUP BY graph, loop_counter)"""


ARRIVALS_CTE = (
    "arrivals AS (FROM edge_arrivals WHERE src IS NOT NULL AND dst IS NOT NULL)"
)
_WITH_LABELS = f"WITH RECURSIVE {EDGES_CTE}, {build_labels_ctes('labels', 'SELECT 0, * FROM edges')}"
_TRACE_CTES = build_trace_ctes("SELECT 0, * FROM edges", "SELECT 0")
_START_ROW = "SELECT 0 AS loop_counter, 'start' AS command, 0::BIGINT AS accum, 0::BIGINT AS length"

COMPONENT_LABELS = f"{_WITH_LABELS} SELECT node, component FROM labels"

ITERATION_LOG = f"""
WITH RECURSIVE {EDGES_CTE}, {_TRACE_CTES}
{_START_ROW} UNION ALL SELECT loop_counter, 'ded_reduce', accum, length FROM iterations"""

STEP_LOG = f"""
WITH RECURSIVE {EDGES_CTE}, {_TRACE_CTES},
incoming AS (
    SELECT loop_counter + 1 AS loop_counter, count(*) AS ends, count(DISTINCT node) AS nodes
    FROM (SELECT loop_counter, unnest([src, dst]) AS node FROM pairs) GROUP BY ALL)
{_START_ROW}
UNION ALL
SELECT loop_counter,
       unnest(['it_map', 'it_groupby', 'it_reduce', 'ded_map', 'ded_groupby', 'ded_reduce']),
       unnest([0, 0, accum, accum, accum, accum]),
       unnest([coalesce(ends, 0), coalesce(nodes, 0), emitted, emitted, length, length])
FROM iterations LEFT JOIN incoming USING (loop_counter)"""

RESUMED_LABELS = f"""
{_WITH_LABELS}, {_TRACE_CTES},
saved AS (
    SELECT src AS node, min(dst) AS saved_label FROM pairs
    WHERE loop_counter = (SELECT least(2, max(loop_counter)) FROM iterations) GROUP BY src)
SELECT node, component, saved_label FROM labels LEFT JOIN saved USING (node)"""

COMPONENT_SIZES = f"""
{_WITH_LABELS}
SELECT component, count(DISTINCT node) AS nodes, count(src) AS edges
FROM labels LEFT JOIN edges ON src = node GROUP BY component"""

GRAPH_SUMMARY = f"""
SELECT coalesce(sum(nodes), 0)::BIGINT AS nodes, coalesce(sum(edges), 0)::BIGINT AS edges,
       2 * sum(edges) / sum(nodes) AS mean_degree, count(*) AS components,
       coalesce(max(nodes), 0) AS largest
FROM ({COMPONENT_SIZES})"""

LABELS_WITH_ISOLATED_NODES = f"""
WITH RECURSIVE {FILE_EDGES_CTES}, {FILE_HEADERS_CTE}, {build_labels_ctes("labels", "FROM file_edges")},
declared AS (SELECT file_name AS graph, unnest(range(1, declared_nodes + 1)) AS node FROM headers)
SELECT graph AS file_name, node, coalesce(component, node) AS component,
       labels.component IS NULL AS isolated
FROM labels FULL JOIN declared USING (graph, node)"""

LARGEST_COMPONENT_EDGES = f"""
{_WITH_LABELS}
SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst, component
FROM edges JOIN labels ON node = src
WHERE src != dst
  AND component = (SELECT component FROM labels GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""

ARRIVAL_CLASSIFICATIONS = f"""
{_WITH_LABELS}
SELECT DISTINCT arrival_id, a.component AS src_component, b.component AS dst_component,
       CASE WHEN src IS NULL OR dst IS NULL THEN 'invalid'
            WHEN a.node IS NULL OR b.node IS NULL THEN 'new_node'
            WHEN a.component = b.component THEN 'connected' ELSE 'bridge' END AS verdict
FROM edge_arrivals LEFT JOIN labels AS a ON a.node = src LEFT JOIN labels AS b ON b.node = dst"""

MERGED_LABELS = f"""
{_WITH_LABELS}, {ARRIVALS_CTE},
{build_labels_ctes("merged", "SELECT 0, * FROM edges UNION SELECT 0, src, dst FROM arrivals")}
SELECT node, labels.component AS old_component, merged.component,
       CASE WHEN labels.component IS NULL THEN 'inserted'
            WHEN labels.component = merged.component THEN 'unchanged' ELSE 'updated' END AS change
FROM merged LEFT JOIN labels USING (node)"""

LABELS_AFTER_EXPIRY = f"""
WITH RECURSIVE {EDGES_CTE}, {ARRIVALS_CTE},
recent AS (FROM arrivals WHERE seen_at >= (SELECT max(received_at) FROM edge_arrivals) - INTERVAL 168 HOURS),
{build_labels_ctes("labels", "SELECT 0, * FROM edges UNION SELECT 0, src, dst FROM arrivals")},
{build_labels_ctes("repaired", "SELECT 0, * FROM edges UNION SELECT 0, src, dst FROM recent")}
SELECT node, labels.component AS old_component, repaired.component,
       CASE WHEN repaired.component IS NULL THEN 'deleted'
            WHEN labels.component = repaired.component THEN 'unchanged' ELSE 'updated' END AS change
FROM labels LEFT JOIN repaired USING (node)"""

LABELS_WITHOUT_HUBS = f"""
WITH RECURSIVE {NEIGHBORS_CTES}, {build_labels_ctes("labels", "SELECT 0, * FROM edges")},
hubs AS (
    SELECT node FROM neighbors WHERE node != neighbor
    GROUP BY node HAVING count(DISTINCT neighbor) > 100),
inner_edges AS (FROM edges WHERE src NOT IN (FROM hubs) AND dst NOT IN (FROM hubs)),
{build_labels_ctes("split", "SELECT 0, * FROM inner_edges")}
SELECT node, node IN (FROM hubs) AS is_hub, labels.component,
       if(node IN (FROM hubs), NULL, coalesce(split.component, node)) AS split_component
FROM labels LEFT JOIN split USING (node)"""

GROWTH_BY_DAY = f"""
WITH RECURSIVE {EDGES_CTE}, {ARRIVALS_CTE},
dated AS (
    SELECT make_timestamp(epoch_us(seen_at))::DATE AS since, src, dst FROM arrivals
    UNION ALL SELECT '-infinity', * FROM edges),
days AS (SELECT DISTINCT since AS day FROM dated WHERE isfinite(since)),
{build_labels_ctes("labels", "SELECT day, src, dst FROM days JOIN dated ON since <= day")}
SELECT graph AS seen_on, sum(size)::BIGINT AS nodes, count(*) AS components, max(size) AS largest
FROM (SELECT graph, count(*) AS size FROM labels GROUP BY graph, component) GROUP BY graph"""

COPURCHASE_COMPONENTS = f"""
WITH RECURSIVE bulk AS (FROM lineitem WHERE l_quantity >= 46 AND NOT isnan(l_quantity)),
together AS (
    SELECT 0, a.l_partkey AS src, b.l_partkey AS dst
    FROM bulk AS a JOIN bulk AS b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey),
{build_labels_ctes("labels", "FROM together")}
SELECT node, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels"""

SPANNING_FOREST = f"""
{_WITH_LABELS},
depths(node, hops) USING KEY (node) AS (
    SELECT node, 0 FROM labels WHERE node = component
    UNION ALL
    SELECT DISTINCT dst, hops + 1 FROM depths JOIN labels_links ON src = node
    WHERE dst NOT IN (SELECT node FROM recurring.depths)),
parents AS (
    SELECT src AS node, min(dst) AS parent
    FROM labels_links JOIN depths AS own ON own.node = src JOIN depths AS other ON other.node = dst
    WHERE other.hops = own.hops - 1 GROUP BY src)
SELECT node, component, hops, parent FROM labels JOIN depths USING (node) LEFT JOIN parents USING (node)"""
