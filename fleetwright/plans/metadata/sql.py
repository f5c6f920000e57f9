"""DuckDB SQL equivalents of the catalog and lineage queries."""

_HARVEST_CTE = """
harvest AS (
    SELECT DISTINCT *,
           'urn:li:dataset:(urn:li:dataPlatform:mariadb,' || table_schema || '.' || table_name
               || ',PROD)' AS urn
    FROM catalog_columns WHERE harvested_on = (SELECT max(harvested_on) FROM catalog_columns)
)"""

_LINEAGE_CTE = """
declared AS (
    SELECT * FROM (
        SELECT DISTINCT job_id, side, coalesce(
            d.urn,
            'urn:li:dataset:(urn:li:dataPlatform:' || d.platform || ','
                || coalesce(d.platform_instance || '.', '') || d.name || ','
                || coalesce(d.env, 'PROD') || ')'
        ) AS urn
        FROM (
            SELECT job_id, 'in' AS side, unnest(inlets) AS d FROM job_defs
            UNION ALL SELECT job_id, 'out', unnest(outlets) FROM job_defs
        )
    ) WHERE urn IS NOT NULL
),
inlets AS (SELECT job_id, urn FROM declared WHERE side = 'in'),
outlets AS (SELECT job_id, urn FROM declared WHERE side = 'out'),
edges AS (
    SELECT job_id, inlets.urn AS upstream, outlets.urn AS downstream
    FROM inlets JOIN outlets USING (job_id)
)"""

_PATHS_CTE = f"""
{_LINEAGE_CTE},
paths (upstream, downstream, hops) USING KEY (upstream, downstream) AS (
    SELECT DISTINCT urn, urn, 0 FROM declared
    UNION ALL
    SELECT DISTINCT p.upstream, e.downstream, p.hops + 1
    FROM paths p JOIN edges e ON e.upstream = p.downstream
    ANTI JOIN recurring.paths known
      ON known.upstream = p.upstream AND known.downstream = e.downstream
)"""

CATALOG_INGEST = CATALOG_SNAPSHOT = f"""
WITH {_HARVEST_CTE}
SELECT table_schema, table_name, urn, CAST(count(*) AS INT) AS column_count,
       list(column_name ORDER BY ordinal_position, column_name) AS column_names,
       list(data_type ORDER BY ordinal_position, column_name) AS data_types,
       coalesce(
           list(column_name ORDER BY ordinal_position, column_name) FILTER (column_key = 'PRI'), []
       ) AS primary_key
FROM harvest GROUP BY table_schema, table_name, urn
"""

CATALOG_SCHEMA_DRIFT = """
WITH harvests AS (
    SELECT harvested_on, row_number() OVER (ORDER BY harvested_on) AS number
    FROM catalog_columns GROUP BY harvested_on
),
later AS (
    SELECT DISTINCT * EXCLUDE (harvested_on) FROM catalog_columns JOIN harvests USING (harvested_on)
),
earlier AS (SELECT * REPLACE (number + 1 AS number) FROM later),
lasting AS (
    SELECT number, table_schema, table_name, true AS lasts FROM later
    INTERSECT SELECT number, table_schema, table_name, true FROM earlier
)
SELECT harvested_on, table_schema, table_name, column_name,
       CASE WHEN earlier.ordinal_position IS NULL THEN 'added'
            WHEN later.ordinal_position IS NULL THEN 'dropped'
            WHEN lower(earlier.data_type) IS DISTINCT FROM lower(later.data_type)
              OR lower(earlier.is_nullable) IS DISTINCT FROM lower(later.is_nullable)
            THEN 'altered' END AS change,
       earlier.data_type AS old_type, later.data_type AS new_type, lasts IS NULL AS whole_table
FROM earlier FULL JOIN later USING (number, table_schema, table_name, column_name)
JOIN harvests USING (number) LEFT JOIN lasting USING (number, table_schema, table_name)
WHERE number > 1 AND change IS NOT NULL
"""

NARROW_KEY_AUDIT = f"""
WITH {_HARVEST_CTE}, {_LINEAGE_CTE}
SELECT table_schema, table_name, column_name, type AS data_type,
       (1::BIGINT << (bits - 1)) - 1 AS max_value,
       (SELECT count(DISTINCT job_id) FROM declared WHERE declared.urn = harvest.urn) AS jobs
FROM harvest
JOIN (VALUES ('tinyint', 8), ('smallint', 16), ('mediumint', 24), ('int', 32)) narrow(type, bits)
  ON type = lower(harvest.data_type)
WHERE column_key = 'PRI'
"""

LINEAGE_CATALOG_GAPS = f"""
WITH {_HARVEST_CTE}, {_LINEAGE_CTE}
SELECT urn, 'not_in_catalog' AS gap, count(DISTINCT job_id) AS jobs
FROM declared ANTI JOIN harvest USING (urn)
WHERE starts_with(urn, 'urn:li:dataset:(urn:li:dataPlatform:mariadb,') AND ends_with(urn, ',PROD)')
GROUP BY urn
UNION SELECT urn, 'unused', 0 FROM harvest ANTI JOIN declared USING (urn)
"""

DATASET_URNS = f"""
WITH {_LINEAGE_CTE},
counted AS (
    SELECT urn, count(*) FILTER (side = 'in') AS readers, count(*) FILTER (side = 'out') AS writers,
           CASE WHEN urn LIKE 'urn:li:dataset:(urn:li:dataPlatform:%,%,%)'
                THEN string_split(urn[37:-2], ',') END AS parts
    FROM declared GROUP BY urn
)
SELECT urn, parts[1] AS platform, array_to_string(parts[2:-2], ',') AS name, parts[-1] AS env,
       readers, writers
FROM counted
"""

LINEAGE_EMIT = LINEAGE_EDGES = f"WITH {_LINEAGE_CTE} SELECT * FROM edges"

LINEAGE_IMPACT = f"WITH RECURSIVE {_PATHS_CTE} SELECT * FROM paths WHERE hops > 0"

LINEAGE_COMPONENTS = f"""
WITH RECURSIVE {_LINEAGE_CTE},
links AS (SELECT upstream, downstream FROM edges UNION SELECT downstream, upstream FROM edges),
lowest (urn, component) USING KEY (urn) AS (
    SELECT DISTINCT urn, urn FROM declared
    UNION ALL
    SELECT downstream, min(changed.component)
    FROM lowest changed JOIN links ON upstream = changed.urn
    JOIN recurring.lowest held ON held.urn = downstream
    WHERE changed.component < held.component GROUP BY downstream
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM lowest
"""

JOB_BUILD_ORDER = f"""
WITH RECURSIVE {_LINEAGE_CTE},
precedes AS (
    SELECT DISTINCT outlets.job_id AS first, inlets.job_id AS next
    FROM outlets JOIN inlets USING (urn) WHERE first <> next
),
chains AS (
    SELECT * FROM precedes
    UNION SELECT c.first, p.next FROM chains c JOIN precedes p ON p.first = c.next
),
cyclic AS (SELECT first FROM chains WHERE first = next),
statuses AS (
    SELECT job_id,
           CASE WHEN job_id IN (SELECT first FROM cyclic) THEN 'in_cycle'
                WHEN job_id IN (SELECT next FROM chains JOIN cyclic USING (first))
                    THEN 'behind_cycle'
                ELSE 'ordered' END AS status
    FROM job_defs
),
levels AS (
    SELECT job_id, 0 AS level FROM statuses WHERE status = 'ordered'
    UNION
    SELECT next, level + 1 FROM levels JOIN precedes ON first = levels.job_id
    JOIN statuses ON statuses.job_id = next WHERE status = 'ordered'
)
SELECT job_id, status, max(level) AS level
FROM statuses LEFT JOIN levels USING (job_id) GROUP BY ALL
"""

STALE_DATASETS = f"""
WITH RECURSIVE {_PATHS_CTE},
broken AS (
    SELECT job_id FROM job_runs WHERE state IN ('success', 'failed')
    GROUP BY job_id HAVING last(state ORDER BY execution_date, id) = 'failed'
)
SELECT downstream AS urn, min(hops) AS distance, first(job_id ORDER BY hops, job_id) AS nearest_job,
       count(DISTINCT job_id) AS broken_jobs
FROM broken JOIN outlets USING (job_id) JOIN paths ON upstream = outlets.urn GROUP BY downstream
"""
