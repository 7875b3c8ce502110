"""Dependency jobs over the script catalog, execution history and landing listing.

Each job takes ``(spark, root)`` and reads the tables by their configured
names.  The ``*_SQL`` constants state the same results in DuckDB SQL; they
share :data:`DEPENDENCY_CTES`, which parses the lists exactly as the jobs do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import dependencies as dep
from quarry.operators import file_names, graph
from quarry.plans.runs import RUN_FIELDS_CTES
from quarry.session import work_path
from quarry.sources.tables import TableNames, Tables

# White space stripped from list items: Unicode separators, ASCII controls \t-\r, NEL and \x1c-\x1f.
_WS = r"[\s\x0b\x{85}\x1c-\x1f\pZ]"


def name_list_sql(col: str) -> str:
    """DuckDB expression parsing a comma-separated list column like the jobs do."""
    strip = r"regexp_replace(x, '^" + _WS + r"+|" + _WS + r"+$', '', 'g')"
    return (
        f"list_filter(list_transform(string_split(coalesce({col}, ''), ','), lambda x: {strip}), lambda x: x <> '')"
    )


def id_list_sql(col: str) -> str:
    return f"list_transform({name_list_sql(col)}, lambda x: CAST(x AS BIGINT))"


DEPENDENCY_CTES = f"""
cat AS (SELECT *, {name_list_sql("dependencies")} AS file_list,
               {id_list_sql("sql_dependencies")} AS id_list FROM script_catalog),
pending AS (SELECT * FROM cat WHERE execution_status IS DISTINCT FROM 'SUCCESS'),
done AS (SELECT DISTINCT script_id FROM execution_history WHERE status = 'SUCCESS'),
fe AS (SELECT DISTINCT script_id, unnest(file_list) AS file_name FROM pending),
se AS (SELECT DISTINCT script_id, unnest(id_list) AS dep_id FROM pending),
miss AS (SELECT * FROM fe WHERE NOT EXISTS (SELECT 1 FROM landing_files l WHERE l.file_name = fe.file_name)),
unmet AS (SELECT * FROM se WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.script_id = se.dep_id)),
ready AS (SELECT p.script_id, p.script_name, p.script_path,
                 p.script_id NOT IN (SELECT script_id FROM miss) AS file_deps_met,
                 p.script_id NOT IN (SELECT script_id FROM unmet) AS sql_deps_met
          FROM pending p)
"""


def _tables(spark: SparkSession, root: str, names: TableNames | None = None) -> Tables:
    return Tables(spark, root, names)


def pending_scripts(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Catalog rows not marked exactly SUCCESS."""
    return dep.pending_scripts(_tables(spark, root, names).script_catalog)


PENDING_SCRIPTS_SQL = "SELECT * FROM script_catalog WHERE execution_status IS DISTINCT FROM 'SUCCESS'"


def table_scan(
    spark: SparkSession, root: str, name: str = "script_catalog") -> DataFrame:
    """Every row and column of the table with the configured name."""
    from quarry.sources.tables import read_table

    return read_table(spark, name, root)


TABLE_SCAN_SQL = "SELECT * FROM script_catalog"


def parse_name_list(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Each catalog row's file dependencies as a clean list of names."""
    return dep.name_lists(_tables(spark, root, names).script_catalog)


PARSE_NAME_LIST_SQL = f"SELECT script_id, {name_list_sql('dependencies')} AS file_names FROM script_catalog"


def parse_id_list(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Each catalog row's upstream script ids as a list of integers."""
    return dep.id_lists(_tables(spark, root, names).script_catalog)


PARSE_ID_LIST_SQL = f"SELECT script_id, {id_list_sql('sql_dependencies')} AS sql_ids FROM script_catalog"


def file_deps_met(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Whether each pending script's files are all in the landing listing."""
    t = _tables(spark, root, names)
    return dep.file_deps_met(t.script_catalog, t.landing_files)


FILE_DEPS_MET_SQL = f"""
WITH {DEPENDENCY_CTES}
SELECT p.script_id, count(m.file_name) = 0 AS file_deps_met, count(m.file_name)::BIGINT AS n_missing
FROM pending p LEFT JOIN miss m USING (script_id) GROUP BY p.script_id
"""


def sql_deps_met(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Whether each pending script's upstream scripts have all succeeded."""
    t = _tables(spark, root, names)
    return dep.sql_deps_met(t.script_catalog, t.execution_history)


SQL_DEPS_MET_SQL = f"""
WITH {DEPENDENCY_CTES}
SELECT script_id, list_sort(list_distinct(id_list)) AS sql_deps,
       script_id NOT IN (SELECT script_id FROM unmet) AS sql_deps_met
FROM pending
"""


def dependency_graph(
    spark: SparkSession, root: str, names: TableNames | None = None, output_path: str | None = None
) -> DataFrame:
    """Build the graph of pending scripts and write it as a table.

    Catalog and history are read by their configured names and the landing
    listing is taken as a table; the graph is written as Parquet to
    ``output_path`` (a new folder under the shared folder by default) and
    returned as read back.
    """
    t = _tables(spark, root, names)
    g = dep.dependency_graph(t.script_catalog, t.execution_history, t.landing_files)
    path = output_path or work_path(spark, "dependency-graph")
    g.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


_DOWNSTREAM_SQL = """
down AS (SELECT s.dep_id AS script_id, list_sort(list(DISTINCT s.script_id)) AS downstream_scripts
         FROM se s WHERE s.dep_id IN (SELECT script_id FROM pending) GROUP BY s.dep_id)
"""

DEPENDENCY_GRAPH_SQL = f"""
WITH {DEPENDENCY_CTES}, {_DOWNSTREAM_SQL}
SELECT r.script_id, r.script_name, r.script_path, r.file_deps_met,
       list_sort(list_distinct(p.id_list)) AS sql_deps, r.sql_deps_met,
       r.file_deps_met AND r.sql_deps_met AS execution_ready,
       coalesce(d.downstream_scripts, []::BIGINT[]) AS downstream_scripts
FROM ready r JOIN pending p USING (script_id) LEFT JOIN down d USING (script_id)
"""


def downstream_scripts(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Per pending script, the pending scripts that list it directly."""
    return dep.downstream_scripts(_tables(spark, root, names).script_catalog)


DOWNSTREAM_SCRIPTS_SQL = f"""
WITH {DEPENDENCY_CTES}, {_DOWNSTREAM_SQL}
SELECT p.script_id, coalesce(d.downstream_scripts, []::BIGINT[]) AS downstream_scripts
FROM pending p LEFT JOIN down d USING (script_id)
"""


def ready_scripts(
    spark: SparkSession, root: str, lists_path: str | None = None, names: TableNames | None = None
) -> DataFrame:
    """Scripts ready to run now; also publishes the pending and ready id lists as JSON."""
    t = _tables(spark, root, names)
    lists = dep.script_id_lists(t.script_catalog, t.execution_history, t.landing_files)
    write_id_lists(lists, lists_path or work_path(spark, "script-id-lists"))
    return dep.ready_scripts(t.script_catalog, t.execution_history, t.landing_files)


READY_SCRIPTS_SQL = f"""
WITH {DEPENDENCY_CTES}
SELECT script_id, script_name, script_path FROM ready WHERE file_deps_met AND sql_deps_met
"""


def write_id_lists(lists: DataFrame, path: str) -> None:
    """Write (list_name, JSON array of ids) rows as JSON lines."""
    lists.select("list_name", F.to_json("script_ids").alias("script_ids")).coalesce(1).write.mode(
        "errorifexists"
    ).json(path)


def script_id_lists(
    spark: SparkSession, root: str, lists_path: str | None = None, names: TableNames | None = None
) -> DataFrame:
    """The pending ids and the ready ids as two named lists, also written as JSON."""
    t = _tables(spark, root, names)
    lists = dep.script_id_lists(t.script_catalog, t.execution_history, t.landing_files)
    path = lists_path or work_path(spark, "script-id-lists")
    write_id_lists(lists, path)
    return spark.read.schema("list_name string, script_ids string").json(path).select(
        "list_name",
        F.from_json("script_ids", "array<bigint>").alias("script_ids"),
        F.size(F.from_json("script_ids", "array<bigint>")).cast("long").alias("n_ids"),
    )


SCRIPT_ID_LISTS_SQL = f"""
WITH {DEPENDENCY_CTES}
SELECT 'all_scripts' AS list_name, coalesce(list_sort(list(script_id)), []::BIGINT[]) AS script_ids,
       count(*)::BIGINT AS n_ids FROM pending
UNION ALL
SELECT 'ready_scripts', coalesce(list_sort(list(script_id)), []::BIGINT[]), count(*)::BIGINT
FROM ready WHERE file_deps_met AND sql_deps_met
"""


def completion_check(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Whether no pending script is ready, with pending, ready and blocked counts."""
    t = _tables(spark, root, names)
    return dep.completion_check(t.script_catalog, t.execution_history, t.landing_files)


COMPLETION_CHECK_SQL = f"""
WITH {DEPENDENCY_CTES}
SELECT count_if(file_deps_met AND sql_deps_met) = 0 AS all_complete, count(*)::BIGINT AS n_pending,
       count_if(file_deps_met AND sql_deps_met)::BIGINT AS n_ready,
       (count(*) - count_if(file_deps_met AND sql_deps_met))::BIGINT AS n_blocked
FROM ready
"""


def blocked_scripts(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Pending scripts not ready, with what blocks them."""
    t = _tables(spark, root, names)
    return dep.blocked_scripts(t.script_catalog, t.execution_history, t.landing_files)


BLOCKED_SCRIPTS_SQL = f"""
WITH {DEPENDENCY_CTES},
mf AS (SELECT script_id, list_sort(list(file_name)) AS missing_files FROM miss GROUP BY script_id),
us AS (SELECT script_id, list_sort(list(dep_id)) AS unmet_scripts FROM unmet GROUP BY script_id)
SELECT coalesce(mf.script_id, us.script_id) AS script_id,
       coalesce(mf.missing_files, []::VARCHAR[]) AS missing_files,
       coalesce(us.unmet_scripts, []::BIGINT[]) AS unmet_scripts
FROM mf FULL OUTER JOIN us ON mf.script_id = us.script_id
"""


def missing_files(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Files pending scripts need but the landing folder lacks."""
    t = _tables(spark, root, names)
    return dep.missing_files(t.script_catalog, t.landing_files)


MISSING_FILES_SQL = f"""
WITH {DEPENDENCY_CTES}
SELECT file_name, count(DISTINCT script_id)::BIGINT AS n_scripts FROM miss GROUP BY file_name
"""


def unknown_dependencies(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Listed upstream ids that name no catalog script."""
    return dep.unknown_dependencies(_tables(spark, root, names).script_catalog)


UNKNOWN_DEPENDENCIES_SQL = f"""
WITH {DEPENDENCY_CTES},
alle AS (SELECT DISTINCT script_id, unnest(id_list) AS dep_id FROM cat)
SELECT script_id, dep_id AS unknown_id FROM alle
WHERE dep_id NOT IN (SELECT script_id FROM script_catalog)
"""


def catalog_history_disagreement(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Scripts whose catalog status and history disagree about success."""
    t = _tables(spark, root, names)
    return dep.catalog_history_disagreement(t.script_catalog, t.execution_history)


CATALOG_HISTORY_DISAGREEMENT_SQL = f"""
WITH {DEPENDENCY_CTES}
SELECT * FROM (
  SELECT c.script_id, c.execution_status, coalesce(c.execution_status = 'SUCCESS', false) AS catalog_success,
         c.script_id IN (SELECT script_id FROM done) AS history_success
  FROM script_catalog c) t
WHERE catalog_success <> history_success
"""


def landing_file_staleness(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Files pending scripts need that have not changed since every reader last succeeded."""
    t = _tables(spark, root, names)
    return dep.landing_file_staleness(t.script_catalog, t.execution_history, t.landing_files)


LANDING_FILE_STALENESS_SQL = f"""
WITH {DEPENDENCY_CTES},
allf AS (SELECT DISTINCT script_id, unnest(file_list) AS file_name,
                execution_status IS DISTINCT FROM 'SUCCESS' AS is_pending FROM cat),
last AS (SELECT script_id, max(execution_time) AS last_ok FROM execution_history
         WHERE status = 'SUCCESS' AND execution_time IS NOT NULL GROUP BY script_id),
per_file AS (
  SELECT a.file_name, count(*) AS readers, count(l.last_ok) AS timed,
         count_if(a.is_pending)::BIGINT AS n_pending_readers, min(l.last_ok) AS oldest_reader_success
  FROM allf a LEFT JOIN last l USING (script_id) GROUP BY a.file_name)
SELECT p.file_name, f.modified_at, p.n_pending_readers, p.oldest_reader_success
FROM per_file p JOIN landing_files f USING (file_name)
WHERE p.n_pending_readers > 0 AND p.readers = p.timed AND f.modified_at < p.oldest_reader_success
"""


def newly_ready(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Scripts freed by the batch of run results (classified per run)."""
    from quarry.operators.runs import classify_runs

    t = _tables(spark, root, names)
    completions = classify_runs(t.run_results).select("script_id", "status")
    return dep.newly_ready(t.script_catalog, t.execution_history, t.landing_files, completions)


def premature_runs(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Runs that started before all their upstream scripts had succeeded."""
    t = _tables(spark, root, names)
    return dep.premature_runs(t.script_catalog, t.execution_history, t.run_results)


PREMATURE_RUNS_SQL = f"""
WITH {DEPENDENCY_CTES}, {RUN_FIELDS_CTES},
ok AS (SELECT script_id AS dep_id, finished_at AS at FROM classified WHERE status = 'SUCCESS'
       UNION ALL SELECT script_id, execution_time FROM execution_history WHERE status = 'SUCCESS'),
started AS (SELECT run_id, script_id, finished_at - to_seconds(execution_duration) AS started_at,
                   coalesce(status = 'SUCCESS', false) AS succeeded FROM classified),
needs AS (SELECT DISTINCT script_id, unnest(id_list) AS dep_id FROM cat)
SELECT s.run_id, s.script_id, s.started_at, list_sort(list(n.dep_id)) AS unmet_scripts, s.succeeded
FROM started s JOIN needs n USING (script_id)
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.dep_id = n.dep_id AND (ok.at IS NULL OR ok.at <= s.started_at))
GROUP BY s.run_id, s.script_id, s.started_at, s.succeeded
"""


# Run results classified per distinct run, as the run jobs do.
BATCH_SUCCESS_CTE = """
batch_ok AS (
  SELECT DISTINCT script_id FROM (SELECT DISTINCT ON (run_id) script_id, payload FROM run_results) r
  WHERE json_valid(payload)
    AND json_extract_string(payload, '$.state.life_cycle_state') = 'TERMINATED'
    AND json_extract_string(payload, '$.state.result_state') = 'SUCCESS')
"""

NEWLY_READY_SQL = f"""
WITH {DEPENDENCY_CTES}, {BATCH_SUCCESS_CTE}
SELECT p.script_id FROM pending p
WHERE p.script_id NOT IN (SELECT script_id FROM miss)
  AND p.script_id IN (SELECT script_id FROM unmet)
  AND NOT EXISTS (SELECT 1 FROM unmet u WHERE u.script_id = p.script_id
                  AND u.dep_id NOT IN (SELECT script_id FROM batch_ok))
  AND p.script_id NOT IN (SELECT script_id FROM batch_ok)
"""


def dependency_waves(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Each pending script's wave; NULL when it can never become ready."""
    t = _tables(spark, root, names)
    return graph.dependency_waves(t.script_catalog, t.execution_history, t.landing_files)


def critical_path(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """For each pending script with a wave, its deepest unmet parent and the ready script to start with."""
    t = _tables(spark, root, names)
    return graph.critical_paths(t.script_catalog, t.execution_history, t.landing_files)


def fix_first(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """What to repair first: each obstacle with the number of stuck scripts that it alone holds back."""
    t = _tables(spark, root, names)
    return graph.obstacles(t.script_catalog, t.execution_history, t.landing_files)


def rerun_plan(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """The scripts to run again after landing files changed, in waves."""
    t = _tables(spark, root, names)
    return graph.rerun_plan(t.script_catalog, t.landing_files, t.processed_files)


def dependency_cycles(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Scripts on dependency cycles, grouped into cycles."""
    return graph.dependency_cycles(_tables(spark, root, names).script_catalog)


def downstream_closure(
    spark: SparkSession, root: str, roots: tuple[int, ...] = (1,), names: TableNames | None = None
) -> DataFrame:
    """Everything that depends on the root scripts, with the shortest chain length."""
    return graph.downstream_closure(_tables(spark, root, names).script_catalog, roots)


DOWNSTREAM_CLOSURE_SQL = f"""
WITH RECURSIVE {DEPENDENCY_CTES},
e AS (SELECT DISTINCT script_id AS src, unnest(id_list) AS dst FROM cat),
walk(root_id, node, distance) USING KEY (root_id, node) AS (
  SELECT 1::BIGINT, 1::BIGINT, 0::BIGINT
  UNION
  SELECT w.root_id, e.src, w.distance + 1 FROM walk w JOIN e ON e.dst = w.node
  WHERE NOT EXISTS (SELECT 1 FROM recurring.walk r WHERE r.root_id = w.root_id AND r.node = e.src)
)
SELECT root_id, node AS script_id, min(distance)::BIGINT AS distance FROM walk
WHERE node <> root_id GROUP BY root_id, node
"""


def finish_forecast(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """When each pending script can start and finish, and the delay it tolerates."""
    t = _tables(spark, root, names)
    return graph.finish_forecast(t.script_catalog, t.execution_history, t.landing_files, t.run_results)


def file_name_repairs(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """Landing files whose names nearly match a file that a pending script misses."""
    t = _tables(spark, root, names)
    return file_names.file_name_repairs(t.script_catalog, t.landing_files)


def feed_impact(spark: SparkSession, root: str, names: TableNames | None = None) -> DataFrame:
    """How many scripts depend on each file, directly or through other scripts."""
    return graph.feed_impact(_tables(spark, root, names).script_catalog)


# The job counts exactly up to 4096 scripts per file and estimates beyond that.
FEED_IMPACT_SQL = f"""
WITH RECURSIVE {DEPENDENCY_CTES},
listed AS (SELECT DISTINCT unnest(file_list) AS file_name, script_id FROM cat),
e AS (SELECT DISTINCT script_id AS src, unnest(id_list) AS dst FROM cat),
reached(file_name, script_id) AS (
  SELECT file_name, script_id FROM listed
  UNION SELECT r.file_name, e.src FROM reached r JOIN e ON e.dst = r.script_id)
SELECT file_name, (SELECT count(*) FROM listed l WHERE l.file_name = r.file_name)::BIGINT AS n_direct,
       count(*)::BIGINT AS n_all
FROM reached r GROUP BY file_name
"""
