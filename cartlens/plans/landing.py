"""Jobs over delivered CSV files: checks, cleaning, quarantine and loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import incremental as INC
from cartlens.operators import landing as L
from cartlens.sources.tables import read_table
from cartlens.storage import freeze, fresh_path


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "landing_files"), read_table(spark, base_dir, "landing_lines")


def clean_landing_files(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Clean every delivered file; write kept rows ordered by time to
    ``<output>/clean`` and rejected files' lines to ``<output>/quarantine``,
    replacing earlier output; return the written clean rows."""
    root = (output or fresh_path(spark, "landing")).rstrip("/")
    files, lines = _inputs(spark, base_dir)
    kept, verdicts = L.clean_files(files, lines)
    kept.orderBy("timestamp", "file_name", "line_no").write.mode("overwrite").parquet(f"{root}/clean")
    L.quarantined_lines(lines, verdicts).write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/clean")


def validate_header(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.validate_header(*_inputs(spark, base_dir))


def validate_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.validate_values(read_table(spark, base_dir, "landing_lines"))


def quarantine_rejected_files(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Rejected files with their first reason; their lines are kept in the
    quarantine folder."""
    root = (output or fresh_path(spark, "quarantine")).rstrip("/")
    files, lines = _inputs(spark, base_dir)
    verdicts = freeze(L.file_verdicts(files, L.parse_lines(lines)))
    L.quarantined_lines(lines, verdicts).write.mode("overwrite").parquet(f"{root}/lines")
    return verdicts.filter(F.col("reason").isNotNull()).select("file_name", "received_at", "reason", "bad_lines")


def delivery_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.delivery_summary(*_inputs(spark, base_dir))


def delivery_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which delivered files have arrived whole; the streaming ingest holds the others back."""
    return L.completeness(*_inputs(spark, base_dir))


def late_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.late_rows_report(*_inputs(spark, base_dir))


def incremental_clean_load(
    spark: SparkSession, base_dir: str, run_time: dt.datetime | None = None, state_dir: str | None = None,
) -> DataFrame:
    """One load run at ``run_time`` (default: the latest receipt) into
    ``state_dir`` (default: a new folder)."""
    files, lines = _inputs(spark, base_dir)
    if run_time is None:
        run_time = files.agg(F.max("received_at")).first()[0]
    state = state_dir or fresh_path(spark, "incremental-load")
    return INC.load_run(files, lines, state, run_time)


# Reference SQL (DuckDB) of the landing jobs; used by the tests. ``_PARSED``
# applies the reading rules to every line; a field is a run of quoted
# segments and characters other than comma and quote, ended by a comma.
_TOKENS = "['', 'NA', 'null', 'NaN', 'N/A', 'None', 'nan', '#N/A', 'NULL', '<NA>', 'n/a', '-NaN', '-nan', " \
          "'#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN']"

_PARSED = f"""
raw AS (
  SELECT file_name, line_no, regexp_replace(text, '\\r$', '') AS line FROM landing_lines),
split AS (
  SELECT *, list_transform(regexp_extract_all(line || ',', '((?:"[^"]*"|[^,"])*),', 1),
    lambda f: CASE WHEN regexp_matches(f, '^".*"$') THEN replace(f[2:-2], '""', '"') ELSE f END) AS fs
  FROM raw),
fl AS (
  SELECT file_name, line_no, line, len(fs) AS n_fields, fs[1] AS u, fs[2] AS p, fs[3] AS t, fs[4] AS q, fs[5] AS pr,
    line_no > 1 AND line <> '' AS is_data
  FROM split),
typed AS (
  SELECT *,
    list_contains({_TOKENS}, u) AS na_u, list_contains({_TOKENS}, p) AS na_p, list_contains({_TOKENS}, t) AS na_t,
    list_contains({_TOKENS}, q) AS na_q, list_contains({_TOKENS}, pr) AS na_pr,
    CASE WHEN regexp_matches(t, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?$')
      THEN try_cast(replace(t, 'T', ' ') AS TIMESTAMP) END AS tv,
    CASE WHEN regexp_matches(q, '^[+-]?\\d+$') THEN try_cast(q AS BIGINT) END AS qv,
    CASE WHEN regexp_matches(pr, '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?$')
      AND isfinite(try_cast(pr AS DOUBLE)) THEN try_cast(pr AS DOUBLE) END AS pv
  FROM fl),
flags AS (
  SELECT *, is_data AND n_fields <> 5 AS bad_fields,
    is_data AND n_fields = 5 AND NOT na_t AND tv IS NULL AS bad_t,
    is_data AND n_fields = 5 AND NOT na_q AND qv IS NULL AS bad_q,
    is_data AND n_fields = 5 AND NOT na_pr AND pv IS NULL AS bad_p
  FROM typed),
verdict AS (
  SELECT f.file_name, f.received_at,
    CASE WHEN coalesce(max(CASE WHEN l.line_no = 1 THEN l.line END), '') <> 'user_id,product_id,timestamp,quantity,price'
           THEN 'header'
         WHEN count(*) FILTER (WHERE bad_fields) > 0 THEN 'fields'
         WHEN count(*) FILTER (WHERE bad_t) > 0 THEN 'timestamp'
         WHEN count(*) FILTER (WHERE bad_q) > 0 THEN 'quantity'
         WHEN count(*) FILTER (WHERE bad_p) > 0 THEN 'price' END AS reason,
    count(*) FILTER (WHERE is_data AND (bad_fields OR bad_t OR bad_q OR bad_p)) AS bad_lines
  FROM landing_files f LEFT JOIN flags l ON f.file_name = l.file_name
  GROUP BY f.file_name, f.received_at),
kept AS (
  SELECT l.file_name, l.line_no, u AS user_id, p AS product_id, tv AS timestamp, qv AS quantity, pv AS price
  FROM flags l JOIN verdict v ON l.file_name = v.file_name AND v.reason IS NULL
  WHERE is_data AND n_fields = 5 AND NOT (na_u OR na_p OR na_t OR na_q OR na_pr)
    AND tv IS NOT NULL AND qv IS NOT NULL AND pv IS NOT NULL AND pv > 0)
"""

CLEAN_LANDING_FILES_SQL = f"WITH {_PARSED} SELECT * FROM kept"

QUARANTINE_REJECTED_FILES_SQL = f"""
WITH {_PARSED} SELECT file_name, received_at, reason, bad_lines FROM verdict WHERE reason IS NOT NULL
"""

VALIDATE_HEADER_SQL = """
WITH h AS (SELECT file_name, regexp_replace(text, '\\r$', '') AS actual FROM landing_lines WHERE line_no = 1)
SELECT f.file_name, 'user_id,product_id,timestamp,quantity,price' AS expected, h.actual,
  coalesce(len(string_split(h.actual, ',')), 0)::INTEGER AS column_count,
  coalesce(h.actual = 'user_id,product_id,timestamp,quantity,price', false) AS header_ok
FROM landing_files f LEFT JOIN h ON f.file_name = h.file_name
"""

VALIDATE_VALUES_SQL = f"""
WITH {_PARSED}, five AS (SELECT * FROM flags WHERE is_data AND n_fields = 5),
files AS (SELECT DISTINCT file_name FROM landing_lines),
cols AS (SELECT unnest(['user_id', 'product_id', 'timestamp', 'quantity', 'price', '_fields']) AS column_name)
SELECT files.file_name, cols.column_name,
  CASE cols.column_name
    WHEN 'timestamp' THEN (SELECT count(*) FROM five WHERE five.file_name = files.file_name AND bad_t)
    WHEN 'quantity' THEN (SELECT count(*) FROM five WHERE five.file_name = files.file_name AND bad_q)
    WHEN 'price' THEN (SELECT count(*) FROM five WHERE five.file_name = files.file_name AND bad_p)
    WHEN '_fields' THEN (SELECT count(*) FROM flags WHERE flags.file_name = files.file_name AND bad_fields)
    ELSE 0 END AS bad_values,
  CASE cols.column_name
    WHEN 'user_id' THEN (SELECT count(*) FROM five WHERE five.file_name = files.file_name AND na_u)
    WHEN 'product_id' THEN (SELECT count(*) FROM five WHERE five.file_name = files.file_name AND na_p)
    WHEN 'timestamp' THEN (SELECT count(*) FROM five WHERE five.file_name = files.file_name AND na_t)
    WHEN 'quantity' THEN (SELECT count(*) FROM five WHERE five.file_name = files.file_name AND na_q)
    WHEN 'price' THEN (SELECT count(*) FROM five WHERE five.file_name = files.file_name AND na_pr)
    ELSE 0 END AS missing_values
FROM files, cols
"""

LATE_ROWS_REPORT_SQL = f"""
WITH {_PARSED}, acc AS (
  SELECT file_name, received_at,
    strptime(regexp_extract(file_name, '/(\\d{{4}}/\\d{{2}}/\\d{{2}})/', 1), '%Y/%m/%d') AS period_start
  FROM verdict WHERE reason IS NULL)
SELECT a.file_name, a.period_start, count(k.file_name) AS kept_rows,
  count(k.file_name) FILTER (WHERE k.timestamp < a.period_start) AS late_rows,
  max((epoch_us(a.period_start) - epoch_us(k.timestamp)) / 86400000000.0)
    FILTER (WHERE k.timestamp < a.period_start) AS max_late_days,
  (epoch_us(any_value(a.received_at)) - epoch_us(a.period_start)) / 86400000000.0 AS lag_days
FROM acc a LEFT JOIN kept k ON a.file_name = k.file_name GROUP BY a.file_name, a.period_start
"""

DELIVERY_SUMMARY_SQL = f"""
WITH {_PARSED},
cnt AS (SELECT f.file_name, count(l.file_name) AS lines,
          count(*) FILTER (WHERE l.line_no > 1 AND regexp_replace(l.text, '\\r$', '') <> '') AS data_lines,
          string_agg(l.line_no || ':' || l.text, '\\n' ORDER BY l.line_no) AS content
        FROM landing_files f LEFT JOIN landing_lines l ON f.file_name = l.file_name GROUP BY f.file_name),
ordered AS (SELECT v.file_name, v.received_at, v.reason, c.lines, c.data_lines, c.content FROM verdict v JOIN cnt c
            USING (file_name))
SELECT o.file_name, o.received_at, o.lines, o.data_lines, o.reason IS NULL AS accepted,
  (SELECT count(*) FROM kept k WHERE k.file_name = o.file_name) AS kept_rows,
  (SELECT e.file_name FROM ordered e WHERE e.content IS NOT DISTINCT FROM o.content AND e.lines = o.lines
     AND (e.received_at < o.received_at OR (e.received_at = o.received_at AND e.file_name < o.file_name))
   ORDER BY e.received_at, e.file_name LIMIT 1) AS repeat_of
FROM ordered o
"""

DELIVERY_COMPLETENESS_SQL = """
WITH a AS (SELECT file_name, count(*) AS n, sum(strlen(text) + 1)::BIGINT AS b, greatest(max(line_no), 0) - count(DISTINCT line_no) FILTER (WHERE line_no > 0) AS m
  FROM landing_lines GROUP BY file_name)
SELECT coalesce(f.file_name, a.file_name) AS file_name, size_bytes, coalesce(n, 0) AS arrived_lines, coalesce(b, 0) AS arrived_bytes,
  coalesce(m, 0) AS missing_lines,
  CASE WHEN size_bytes IS NULL THEN 'unannounced' WHEN coalesce(b, 0) < size_bytes THEN 'waiting'
    WHEN b = size_bytes AND m = 0 THEN 'complete' ELSE 'damaged' END AS status
FROM landing_files f FULL JOIN a ON f.file_name = a.file_name
"""
