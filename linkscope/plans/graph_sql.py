"""DuckDB reference SQL defining the expected results of the queries in ``graph``."""

EDGES_CTE = "edges AS (SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"

NEIGHBORS_CTES = f"""{EDGES_CTE},
neighbors(node, neighbor) AS (SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges)"""

FILE_EDGES_CTES = r"""
tokens AS (SELECT *, regexp_extract_all(line, '[^ \t\n\v\f\r]+') AS token FROM edge_file_lines),
numbers AS (
    SELECT file_name, line,
           if(regexp_full_match(token[1], '[+-]?[0-9]+'), try_cast(token[1] AS BIGINT), NULL) AS src,
           if(regexp_full_match(token[2], '[+-]?[0-9]+'), try_cast(token[2] AS BIGINT), NULL) AS dst
    FROM tokens),
file_edges AS (
    SELECT file_name, src, dst FROM numbers
    WHERE NOT contains(line, '#') AND src IS NOT NULL AND dst IS NOT NULL)"""

FILE_HEADERS_CTE = """
headers AS (
    SELECT file_name,
           (arg_min(regexp_extract(line, '[0-9]+'), line_no) FILTER (
               regexp_full_match(line, '# Number of nodes is [0-9]{1,18}')))::BIGINT AS declared_nodes,
           (arg_min(regexp_extract(line, '[0-9]+'), line_no) FILTER (
               regexp_full_match(line, '# Expected number of edges is [0-9]{1,18}')
           ))::BIGINT AS expected_edges,
           count(*) AS lines, count(*) FILTER (contains(line, '#')) AS comment_lines
    FROM edge_file_lines GROUP BY file_name)"""

SYMMETRIC_EDGES = (
    f"WITH {NEIGHBORS_CTES} SELECT node AS src, neighbor AS dst FROM neighbors"
)

ADJACENCY_LISTS = f"""
WITH {NEIGHBORS_CTES}
SELECT node, list(neighbor ORDER BY neighbor) AS neighbors, count(*) AS degree
FROM neighbors GROUP BY node"""

ADJACENCY_PAGES = f"""
WITH {NEIGHBORS_CTES},
paged AS (
    SELECT *, (row_number() OVER (PARTITION BY node ORDER BY neighbor) - 1) // 10000 AS page
    FROM neighbors)
SELECT node, page, list(neighbor ORDER BY neighbor) AS neighbors FROM paged GROUP BY node, page"""

MIN_NEIGHBORS = f"""
WITH {NEIGHBORS_CTES}
SELECT node, min(neighbor) AS min_neighbor, count(*) AS degree, min(neighbor) < node AS emits
FROM neighbors GROUP BY node"""

PROPAGATED_PAIRS = f"""
WITH {NEIGHBORS_CTES},
ranked AS (
    SELECT *, min(neighbor) OVER (PARTITION BY node) AS smallest,
           row_number() OVER (PARTITION BY node ORDER BY neighbor) AS place
    FROM neighbors)
SELECT if(place = 1, node, neighbor) AS src, smallest AS dst, (place > 1)::BIGINT AS is_new
FROM ranked WHERE smallest < node"""

PAIR_COUNTS = (
    f"WITH {EDGES_CTE} SELECT src, dst, count(*) AS copies FROM edges GROUP BY src, dst"
)

NEW_PAIR_COUNT = f"""
SELECT count(*) AS emitting_nodes, coalesce(sum(degree - 1), 0)::BIGINT AS new_pairs,
       new_pairs = 0 AS converged
FROM ({MIN_NEIGHBORS}) WHERE emits"""

DEGREE_DISTRIBUTION = f"""
SELECT degree, count(*) AS nodes,
       sum(sum(degree)) OVER (ORDER BY degree DESC) / sum(sum(degree)) OVER () AS tail_share
FROM ({MIN_NEIGHBORS}) GROUP BY degree"""

HUB_NODES = f"""
SELECT node, degree AS approx_degree, (sum(degree) OVER ())::BIGINT AS total_ends
FROM ({MIN_NEIGHBORS}) QUALIFY 500 * degree >= total_ends"""

EDGE_FILE_AUDIT = f"""
WITH {FILE_EDGES_CTES}, {FILE_HEADERS_CTE}
SELECT file_name, comment_lines, count(src) AS edges, lines - comment_lines - edges AS bad_lines,
       count(*) FILTER (src = dst) AS self_loops,
       edges - count(DISTINCT (least(src, dst), greatest(src, dst))) FILTER (src IS NOT NULL)
           AS repeated_edges,
       declared_nodes, expected_edges,
       if(declared_nodes IS NULL, NULL, count(*) FILTER (
           src NOT BETWEEN 1 AND declared_nodes OR dst NOT BETWEEN 1 AND declared_nodes
       )) AS out_of_range
FROM headers LEFT JOIN file_edges USING (file_name)
GROUP BY file_name, comment_lines, lines, declared_nodes, expected_edges"""
