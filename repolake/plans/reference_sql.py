"""DuckDB SQL that states what the jobs return, over the four raw tables
registered as views under their own names.  The tests run each statement
and compare its rows with the Spark job's; the SQL is a second, independent
definition, not used by the jobs."""

# Shared steps: Python repositories, dated repositories, file table, sample,
# lake rows, Python files, import lines and file names (as_of 2023-06-01,
# window 2022-01-01 to 2022-03-31).
PIPELINE = """
WITH python_repos AS (
  SELECT repo_name FROM repo_languages WHERE language[1].name = 'Python'
),
commit_repo AS (
  SELECT unnest(repo_name) AS repo_name, "commit", committer.time_sec AS time_sec FROM repo_commits
),
repo_last_updated AS (
  SELECT repo_name, DATE '1970-01-01' + CAST(floor(max(time_sec) / 86400) AS INTEGER) AS last_updated
  FROM commit_repo
  WHERE repo_name IN (SELECT repo_name FROM python_repos) AND time_sec IS NOT NULL
  GROUP BY repo_name
  HAVING DATE '1970-01-01' + CAST(floor(max(time_sec) / 86400) AS INTEGER) <= DATE '2023-06-01'
),
repo_file_contents AS (
  SELECT f.id AS file_id, f.repo_name, d.last_updated, f.path, c.content, c."binary"
  FROM repo_files f
  JOIN repo_last_updated d ON f.repo_name = d.repo_name
  JOIN blob_contents c ON f.id = c.id
  WHERE f.ref = 'refs/heads/master'
),
sample AS (
  SELECT * FROM repo_file_contents
  WHERE last_updated BETWEEN DATE '2022-01-01' AND DATE '2022-03-31'
),
lake AS (
  SELECT file_id, repo_name, path, content, "binary",
         CAST(year(last_updated) AS BIGINT) AS year, CAST(month(last_updated) AS BIGINT) AS month,
         CAST(day(last_updated) AS BIGINT) AS date
  FROM sample
),
py AS (SELECT * FROM lake WHERE suffix(path, '.py')),
py_files AS (SELECT DISTINCT ON (file_id, repo_name, path) * FROM py),
lines AS (
  SELECT unnest(string_split(content, chr(10))) AS line, repo_name, file_id, path, date, month, year
  FROM py WHERE content IS NOT NULL
),
imports AS (
  SELECT line, date, month, year, repo_name, file_id, path,
         CASE WHEN starts_with(line, 'import ') THEN 'import' ELSE 'from' END AS import_type,
         CASE WHEN starts_with(line, 'import ') THEN substr(line, 8) ELSE substr(line, 6) END AS package_name
  FROM lines WHERE starts_with(line, 'import ') OR starts_with(line, 'from ')
),
filenames AS (
  SELECT string_split(path, '/')[-1] AS filename, date, month, year FROM py
)
"""

PYTHON_REPOS = PIPELINE + "SELECT repo_name FROM python_repos"
REPO_LAST_UPDATED = PIPELINE + "SELECT repo_name, last_updated FROM repo_last_updated"
REPO_FILE_CONTENTS = PIPELINE + "SELECT * FROM repo_file_contents"
SAMPLE_FILE_CONTENTS = PIPELINE + "SELECT * FROM sample"
SAMPLE_FILE_CONTENTS_TEST_RUN = PIPELINE + "SELECT * FROM sample ORDER BY repo_name, path, file_id LIMIT 1000"
LAKE_ROWS = PIPELINE + "SELECT * FROM lake"
LAKE_DAY_2022_03_01 = PIPELINE + """
SELECT file_id, repo_name, path, content, "binary" FROM lake WHERE year = 2022 AND month = 3 AND date = 1"""
PYTHON_FILENAMES = PIPELINE + "SELECT filename, date, month, year FROM filenames"
PACKAGE_IMPORTS = PIPELINE + """
SELECT line, date, month, year, import_type, package_name FROM imports"""
CHECK_ROWS = """
SELECT 'python_repos' AS model, 'repo_name' AS column_name, 'unique' AS rule,
       CAST((SELECT count(*) FROM (SELECT repo_name FROM python_repos WHERE repo_name IS NOT NULL
             GROUP BY repo_name HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'python_repos', 'repo_name', 'not_null',
       CAST((SELECT count(*) FROM python_repos WHERE repo_name IS NULL) AS BIGINT)
UNION ALL SELECT 'repo_last_updated', 'repo_name', 'unique',
       CAST((SELECT count(*) FROM (SELECT repo_name FROM repo_last_updated GROUP BY repo_name
             HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'repo_last_updated', 'repo_name', 'not_null',
       CAST((SELECT count(*) FROM repo_last_updated WHERE repo_name IS NULL) AS BIGINT)
UNION ALL SELECT 'repo_last_updated', 'last_updated', 'not_null',
       CAST((SELECT count(*) FROM repo_last_updated WHERE last_updated IS NULL) AS BIGINT)
UNION ALL SELECT 'repo_file_contents', 'repo_name', 'not_null',
       CAST((SELECT count(*) FROM repo_file_contents WHERE repo_name IS NULL) AS BIGINT)
UNION ALL SELECT 'repo_file_contents', 'last_updated', 'not_null',
       CAST((SELECT count(*) FROM repo_file_contents WHERE last_updated IS NULL) AS BIGINT)
UNION ALL SELECT 'repo_file_contents', 'path', 'not_null',
       CAST((SELECT count(*) FROM repo_file_contents WHERE path IS NULL) AS BIGINT)
UNION ALL SELECT 'repo_file_contents', 'binary', 'not_null',
       CAST((SELECT count(*) FROM repo_file_contents WHERE "binary" IS NULL) AS BIGINT)
UNION ALL SELECT 'sample_file_contents', 'file_id', 'not_null',
       CAST((SELECT count(*) FROM sample WHERE file_id IS NULL) AS BIGINT)
UNION ALL SELECT 'sample_file_contents', 'repo_name', 'not_null',
       CAST((SELECT count(*) FROM sample WHERE repo_name IS NULL) AS BIGINT)
UNION ALL SELECT 'sample_file_contents', 'last_updated', 'not_null',
       CAST((SELECT count(*) FROM sample WHERE last_updated IS NULL) AS BIGINT)
UNION ALL SELECT 'sample_file_contents', 'path', 'not_null',
       CAST((SELECT count(*) FROM sample WHERE path IS NULL) AS BIGINT)
UNION ALL SELECT 'sample_file_contents', 'binary', 'not_null',
       CAST((SELECT count(*) FROM sample WHERE "binary" IS NULL) AS BIGINT)"""
QUALITY_CHECKS = PIPELINE + CHECK_ROWS
# A build whose checks fail publishes no lake, so a rerun then reads no rows.
BUILT_LAKE_ROWS = PIPELINE + ", checks AS (" + CHECK_ROWS + """)
SELECT * FROM lake WHERE (SELECT sum(failures) FROM checks) = 0"""
REPO_COUNT = PIPELINE + "SELECT CAST(count(DISTINCT repo_name) AS BIGINT) AS n_repos FROM lake"
FILES_BY_TYPE = PIPELINE + """
SELECT CASE WHEN suffix(path, '.py') THEN 'Python' ELSE 'Others' END AS file_type,
       CAST(count(*) AS BIGINT) AS n_files
FROM lake GROUP BY 1"""
IMPORT_COUNT = PIPELINE + "SELECT CAST(count(*) AS BIGINT) AS n_imports FROM imports"
IMPORT_STYLE_SHARE = PIPELINE + """
SELECT import_type, CAST(count(*) AS BIGINT) AS n,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM imports GROUP BY import_type"""
PHRASE_COUNT = PIPELINE + """
SELECT CAST(count(*) FILTER (WHERE contains(content, 'This should never happen')) AS BIGINT) AS n_files,
       CAST(coalesce(sum((length(content) - length(replace(content, 'This should never happen', '')))
                        // length('This should never happen')), 0) AS BIGINT) AS n_occurrences
FROM py WHERE content IS NOT NULL"""
TOP_FILENAMES = PIPELINE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, filename) AS BIGINT) AS rank,
       filename, CAST(count(*) AS BIGINT) AS n
FROM filenames GROUP BY filename ORDER BY rank LIMIT 10"""
TOP_PACKAGES = PIPELINE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, package_name) AS BIGINT) AS rank,
       package_name, CAST(count(*) AS BIGINT) AS n
FROM imports GROUP BY package_name ORDER BY rank LIMIT 10"""
TOP_THIRD_PARTY_PACKAGES = PIPELINE + """
, modules AS (
  SELECT regexp_extract(package_name, '^\\s*([A-Za-z0-9_]+)', 1) AS module FROM imports
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, module) AS BIGINT) AS rank,
       module, CAST(count(*) AS BIGINT) AS n
FROM modules
WHERE module <> '' AND module NOT IN ('__future__', 'os', 'sys', 're', 'json', 'time', 'logging',
  'typing', 'collections', 'pathlib', 'itertools', 'functools', 'subprocess', 'datetime', 'math',
  'random', 'unittest', 'argparse', 'csv', 'shutil', 'threading', 'asyncio', 'dataclasses', 'abc',
  'copy', 'hashlib', 'socket', 'struct', 'tempfile', 'glob', 'pickle', 'io', 'enum', 'uuid')
GROUP BY module ORDER BY rank LIMIT 10"""
FILES_PER_REPO = PIPELINE + "SELECT repo_name, CAST(count(*) AS BIGINT) AS n_files FROM lake GROUP BY repo_name"
PARTITION_DAYS = PIPELINE + """
SELECT year, month, date, CAST(count(*) AS BIGINT) AS n_rows FROM lake GROUP BY year, month, date"""
RECENT_REPOS = PIPELINE + """
SELECT CAST(row_number() OVER (ORDER BY last_updated DESC, repo_name) AS BIGINT) AS position,
       repo_name, last_updated FROM repo_last_updated"""
HIGH_WATER_MARK = PIPELINE + """
SELECT 'repo_last_updated' AS table_name, (SELECT max(last_updated) FROM repo_last_updated) AS mark
UNION ALL SELECT 'repo_file_contents', (SELECT max(last_updated) FROM repo_file_contents)"""
REPORT_SLICE_TOP_PACKAGES = PIPELINE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, package_name) AS BIGINT) AS rank,
       package_name, CAST(count(*) AS BIGINT) AS n
FROM imports WHERE year = 2022 AND month = 3 GROUP BY package_name ORDER BY rank LIMIT 10"""
FIRST_LANGUAGE_COUNTS = """
SELECT language[1].name AS first_language, CAST(count(*) AS BIGINT) AS n_rows
FROM repo_languages GROUP BY 1"""
LANGUAGE_BYTES_TOTALS = """
SELECT l.name AS language, CAST(count(DISTINCT repo_name) AS BIGINT) AS n_repos,
       CAST(coalesce(sum(l.bytes), 0) AS BIGINT) AS total_bytes
FROM (SELECT repo_name, unnest(language) AS l FROM repo_languages)
WHERE l.name IS NOT NULL GROUP BY 1"""
COMMITS_PER_REPO = """
SELECT repo_name, CAST(count(DISTINCT "commit") AS BIGINT) AS n_commits,
       min(time_sec) AS first_time_sec, max(time_sec) AS last_time_sec
FROM (SELECT unnest(repo_name) AS repo_name, "commit", committer.time_sec AS time_sec FROM repo_commits)
WHERE repo_name IS NOT NULL GROUP BY repo_name"""
DAILY_COMMIT_ACTIVITY = PIPELINE + """
SELECT DATE '1970-01-01' + CAST(floor(time_sec / 86400) AS INTEGER) AS day,
       CAST(count(DISTINCT "commit") AS BIGINT) AS n_commits,
       CAST(count(DISTINCT repo_name) AS BIGINT) AS n_repos
FROM commit_repo
WHERE time_sec >= 1640995200 AND time_sec < 1648771200
  AND repo_name IN (SELECT repo_name FROM python_repos)
GROUP BY 1"""
HIDDEN_FUTURE_REPOS = PIPELINE + """
SELECT repo_name, max(time_sec) AS max_time_sec,
       CAST(count(DISTINCT "commit") FILTER (WHERE time_sec >= 1685664000) AS BIGINT) AS n_future_commits
FROM commit_repo WHERE repo_name IN (SELECT repo_name FROM python_repos)
GROUP BY repo_name HAVING count(*) FILTER (WHERE time_sec >= 1685664000) > 0"""
PYTHON_REPOS_WITHOUT_COMMITS = PIPELINE + """
SELECT p.repo_name,
       CASE WHEN NOT EXISTS (SELECT 1 FROM commit_repo c WHERE c.repo_name = p.repo_name) THEN 'no_commits'
            WHEN NOT EXISTS (SELECT 1 FROM commit_repo c WHERE c.repo_name = p.repo_name
                             AND c.time_sec IS NOT NULL) THEN 'no_time'
            ELSE 'future' END AS reason
FROM (SELECT DISTINCT repo_name FROM python_repos) p
WHERE p.repo_name NOT IN (SELECT repo_name FROM repo_last_updated)"""
DANGLING_FILE_IDS = """
SELECT DISTINCT repo_name, ref, path, id FROM repo_files
WHERE id NOT IN (SELECT id FROM blob_contents WHERE id IS NOT NULL)"""
FILES_PER_EXTENSION = PIPELINE + """
, names AS (SELECT string_split(path, '/')[-1] AS filename FROM lake)
SELECT CASE WHEN strpos(substr(filename, 2), '.') > 0 THEN string_split(filename, '.')[-1] ELSE '' END
         AS extension,
       CAST(count(*) AS BIGINT) AS n_files
FROM names GROUP BY 1"""
BINARY_SHARE_PER_REPO = PIPELINE + """
SELECT repo_name, CAST(count(*) AS BIGINT) AS n_files,
       CAST(count(*) FILTER (WHERE "binary") AS BIGINT) AS n_binary,
       CAST(count(*) FILTER (WHERE "binary") AS DOUBLE) / count(*) AS binary_share
FROM lake GROUP BY repo_name"""
IMPORT_LINES_PER_FILE = PIPELINE + """
SELECT f.file_id, f.repo_name, f.path,
       CAST(coalesce(length(list_filter(string_split(f.content, chr(10)),
            lambda x: starts_with(x, 'import ') OR starts_with(x, 'from '))), 0) AS BIGINT) AS n_import_lines
FROM py_files f"""
RELATIVE_IMPORT_SHARE = PIPELINE + """
SELECT CAST(count(*) FILTER (WHERE import_type = 'from') AS BIGINT) AS n_from,
       CAST(count(*) FILTER (WHERE import_type = 'from' AND starts_with(package_name, '.')) AS BIGINT)
         AS n_relative,
       CASE WHEN count(*) FILTER (WHERE import_type = 'from') = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE import_type = 'from' AND starts_with(package_name, '.'))
                 / count(*) FILTER (WHERE import_type = 'from') END AS pct_relative
FROM imports"""
PACKAGE_REPO_REACH = PIPELINE + """
SELECT package_name, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT repo_name) AS BIGINT) AS n_repos
FROM imports GROUP BY package_name"""
TOP_PACKAGES_PER_MONTH = PIPELINE + """
SELECT * FROM (
  SELECT year, month,
         CAST(row_number() OVER (PARTITION BY year, month ORDER BY count(*) DESC, package_name) AS BIGINT) AS rank,
         package_name, CAST(count(*) AS BIGINT) AS n
  FROM imports GROUP BY year, month, package_name) WHERE rank <= 5"""
TOP_FILENAMES_PER_MONTH = PIPELINE + """
SELECT * FROM (
  SELECT year, month,
         CAST(row_number() OVER (PARTITION BY year, month ORDER BY count(*) DESC, filename) AS BIGINT) AS rank,
         filename, CAST(count(*) AS BIGINT) AS n
  FROM filenames GROUP BY year, month, filename) WHERE rank <= 5"""
IMPORT_STYLE_BY_MONTH = PIPELINE + """
SELECT year, month, import_type, CAST(count(*) AS BIGINT) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS pct
FROM imports GROUP BY year, month, import_type"""
PACKAGE_FIRST_MONTH = PIPELINE + """
, monthly AS (SELECT package_name, year, month, count(*) AS n FROM imports GROUP BY ALL)
SELECT package_name, year AS first_year, month AS first_month, CAST(n AS BIGINT) AS n_first_month
FROM (SELECT *, row_number() OVER (PARTITION BY package_name ORDER BY year, month) AS r FROM monthly)
WHERE r = 1"""
REPO_TOP_PACKAGE = PIPELINE + """
SELECT repo_name, package_name, n FROM (
  SELECT repo_name, package_name, CAST(count(*) AS BIGINT) AS n,
         row_number() OVER (PARTITION BY repo_name ORDER BY count(*) DESC, package_name) AS r
  FROM imports GROUP BY repo_name, package_name) WHERE r = 1"""
SHARED_BLOB_REACH = """
WITH f AS (SELECT DISTINCT id, repo_name, ref, path FROM repo_files),
per_blob AS (
  SELECT id, CAST(count(DISTINCT repo_name) AS BIGINT) AS n_repos, CAST(count(*) AS BIGINT) AS n_paths
  FROM f GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY n_repos DESC, n_paths DESC, id) AS BIGINT) AS rank,
       id, n_repos, n_paths,
       EXISTS (SELECT 1 FROM blob_contents c WHERE c.id = per_blob.id AND c.content IS NOT NULL) AS has_content
FROM per_blob ORDER BY rank LIMIT 20"""
PHRASE_FILES = PIPELINE + """
SELECT file_id, repo_name, path,
       CAST((length(content) - length(replace(content, 'This should never happen', '')))
            // length('This should never happen') AS BIGINT) AS n_occurrences
FROM py_files WHERE contains(content, 'This should never happen')"""
LARGEST_PYTHON_FILES = PIPELINE + """
SELECT CAST(row_number() OVER (ORDER BY length(content) DESC, repo_name, path, file_id) AS BIGINT) AS rank,
       file_id, repo_name, path, CAST(length(content) AS BIGINT) AS n_chars
FROM py_files WHERE content IS NOT NULL ORDER BY rank LIMIT 20"""
PYTHON_LINES_PER_REPO = PIPELINE + """
SELECT repo_name, CAST(count(*) AS BIGINT) AS n_files,
       CAST(sum(CASE WHEN content IS NULL OR content = '' THEN 0
                     ELSE length(string_split(content, chr(10))) - CASE WHEN suffix(content, chr(10)) THEN 1 ELSE 0 END
                END) AS BIGINT) AS n_lines
FROM py_files GROUP BY repo_name"""
LAKE_ROUNDTRIP_CHECK = PIPELINE + """
SELECT CAST(count(*) AS BIGINT) AS n_sample, CAST(count(*) AS BIGINT) AS n_lake,
       CAST(0 AS BIGINT) AS n_missing, CAST(0 AS BIGINT) AS n_extra FROM lake"""
BRANCH_MIX = PIPELINE + """
SELECT ref, CAST(count(*) AS BIGINT) AS n_files, CAST(count(DISTINCT repo_name) AS BIGINT) AS n_repos
FROM (SELECT DISTINCT * FROM repo_files WHERE repo_name IN (SELECT repo_name FROM python_repos))
GROUP BY ref"""
FULL_BUILD = QUALITY_CHECKS
PACKAGE_COUNTS = PIPELINE + """
SELECT package_name, CAST(count(*) AS BIGINT) AS n FROM imports GROUP BY package_name"""
FIRST_PARENT_DEPTH = """
WITH RECURSIVE c AS (SELECT DISTINCT ON ("commit") "commit", parent[1] AS p FROM repo_commits),
walk AS (
  SELECT "commit" AS start, p AS cur, 0 AS d FROM c
  UNION ALL
  SELECT w.start, c.p, w.d + 1 FROM walk w JOIN c ON c."commit" = w.cur
)
SELECT start AS "commit", CAST(max(d) AS BIGINT) AS depth FROM walk GROUP BY start"""

MONTHLY_LAKE_SUMMARY = PIPELINE + """
, f AS (
  SELECT year, month, CAST(count(DISTINCT repo_name) AS BIGINT) AS n_repos, CAST(count(*) AS BIGINT) AS n_files,
         CAST(count(*) FILTER (WHERE suffix(path, '.py')) AS BIGINT) AS n_python_files
  FROM lake GROUP BY year, month),
l AS (
  SELECT year, month, count(*) AS n, count(*) FILTER (WHERE import_type = 'from') AS n_from
  FROM imports GROUP BY year, month)
SELECT f.year, f.month, n_repos, n_files, n_python_files, CAST(coalesce(l.n, 0) AS BIGINT) AS n_import_lines,
       CASE WHEN coalesce(l.n, 0) = 0 THEN NULL ELSE 100.0 * l.n_from / l.n END AS pct_from
FROM f LEFT JOIN l ON f.year = l.year AND f.month = l.month"""
TOP_MODULES_BY_REPO_REACH = PIPELINE + """
, m AS (
  SELECT repo_name, regexp_extract(package_name, '^\\s*([A-Za-z0-9_]+)', 1) AS module FROM imports),
per AS (
  SELECT module, CAST(count(DISTINCT repo_name) AS BIGINT) AS n_repos, CAST(count(*) AS BIGINT) AS n_lines
  FROM m WHERE module <> '' GROUP BY module)
SELECT CAST(row_number() OVER (ORDER BY n_repos DESC, n_lines DESC, module) AS BIGINT) AS rank,
       module, n_repos, n_lines
FROM per ORDER BY rank LIMIT 10"""
TOP_IMPORT_ALIASES = PIPELINE + """
, a AS (
  SELECT regexp_extract(package_name, '^([A-Za-z0-9_.]+) as ([A-Za-z0-9_]+)\\s*$', 1) AS module,
         regexp_extract(package_name, '^([A-Za-z0-9_.]+) as ([A-Za-z0-9_]+)\\s*$', 2) AS alias
  FROM imports WHERE import_type = 'import')
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, module, alias) AS BIGINT) AS rank,
       module, alias, CAST(count(*) AS BIGINT) AS n
FROM a WHERE module <> '' GROUP BY module, alias ORDER BY rank LIMIT 10"""
TOP_PACKAGE_PAIRS = PIPELINE + """
, fp AS (SELECT DISTINCT file_id, repo_name, path, package_name FROM imports),
pairs AS (
  SELECT a.package_name AS package_a, b.package_name AS package_b, CAST(count(*) AS BIGINT) AS n_files
  FROM fp a JOIN fp b
    ON a.file_id = b.file_id AND a.repo_name = b.repo_name AND a.path = b.path
   AND a.package_name < b.package_name
  GROUP BY 1, 2 HAVING 100 * count(*) >= (SELECT count(*) FROM py_files))
SELECT CAST(row_number() OVER (ORDER BY n_files DESC, package_a, package_b) AS BIGINT) AS rank,
       package_a, package_b, n_files FROM pairs"""
MONTHLY_COMMIT_ACTIVITY = PIPELINE + """
, dated_rows AS (
  SELECT DATE '1970-01-01' + CAST(floor(time_sec / 86400) AS INTEGER) AS day, "commit", repo_name
  FROM commit_repo
  WHERE time_sec IS NOT NULL AND repo_name IN (SELECT repo_name FROM python_repos))
SELECT CAST(year(day) AS BIGINT) AS year, CAST(month(day) AS BIGINT) AS month,
       CAST(count(DISTINCT "commit") AS BIGINT) AS n_commits, CAST(count(DISTINCT repo_name) AS BIGINT) AS n_repos
FROM dated_rows WHERE day <= DATE '2023-06-01' GROUP BY 1, 2"""

# Every load of the commit feed replayed: dates as each load gives them.
LOAD_DATES = PIPELINE.rstrip() + """,
loads AS (
  SELECT DISTINCT delivered_sec AS load, DATE '1970-01-01' + CAST(floor(delivered_sec / 86400) AS INTEGER) AS as_of FROM commit_feed
),
delivered AS (
  SELECT delivered_sec, unnest(repo_name) AS repo_name, committer.time_sec AS time_sec FROM commit_feed
),
load_dates AS (
  SELECT load, repo_name, DATE '1970-01-01' + CAST(floor(max(time_sec) / 86400) AS INTEGER) AS last_updated
  FROM loads JOIN delivered ON delivered_sec <= load
  WHERE repo_name IN (SELECT repo_name FROM python_repos) AND time_sec IS NOT NULL
  GROUP BY load, repo_name, as_of
  HAVING DATE '1970-01-01' + CAST(floor(max(time_sec) / 86400) AS INTEGER) <= as_of
)
"""

REPO_DATE_HISTORY = LOAD_DATES.rstrip() + """,
numbered AS (SELECT load, row_number() OVER (ORDER BY load) AS i, lead(load) OVER (ORDER BY load) AS next FROM loads),
runs AS (
  SELECT repo_name, last_updated, load, next,
         i - row_number() OVER (PARTITION BY repo_name, last_updated ORDER BY load) AS run
  FROM load_dates JOIN numbered USING (load)
)
SELECT repo_name, last_updated, min(load) AS valid_from,
       CASE WHEN bool_or(next IS NULL) THEN NULL ELSE max(next) END AS valid_to
FROM runs GROUP BY repo_name, last_updated, run
"""

REPO_BUS_FACTOR = PIPELINE.rstrip() + """,
authored AS (
  SELECT DISTINCT "commit", author.email AS email, unnest(repo_name) AS repo_name FROM repo_commits WHERE author.email IS NOT NULL
),
per_author AS (
  SELECT repo_name, email, count(*) AS n FROM authored
  WHERE repo_name IN (SELECT repo_name FROM python_repos) GROUP BY repo_name, email
),
ranked AS (
  SELECT repo_name, n, row_number() OVER w AS place, sum(n) OVER w AS reached, sum(n) OVER (PARTITION BY repo_name) AS total
  FROM per_author WINDOW w AS (PARTITION BY repo_name ORDER BY n DESC, email ROWS UNBOUNDED PRECEDING)
)
SELECT repo_name, CAST(max(total) AS BIGINT) AS n_commits, count(*) AS n_authors,
       min(place) FILTER (2 * reached >= total) AS bus_factor, max(n) / max(total) AS top_share
FROM ranked GROUP BY repo_name
"""

CONTRIBUTOR_RETENTION = PIPELINE.rstrip() + """,
authored AS (
  SELECT DISTINCT email, CAST(date_trunc('month', day) AS DATE) AS month FROM (
    SELECT author.email AS email, DATE '1970-01-01' + CAST(floor(author.time_sec / 86400) AS INTEGER) AS day,
           unnest(repo_name) AS repo_name
    FROM repo_commits WHERE author.time_sec > 0 AND author.email IS NOT NULL)
  WHERE day <= DATE '2023-06-01' AND repo_name IN (SELECT repo_name FROM python_repos)
),
joined AS (SELECT email, month, min(month) OVER (PARTITION BY email) AS cohort_month FROM authored),
sizes AS (SELECT cohort_month, count(DISTINCT email) AS cohort_size FROM joined GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_later, cohort_size, count(*) AS n_active,
       count(*) / cohort_size AS share
FROM joined JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""

PACKAGE_COOCCURRENCE = PIPELINE.rstrip() + """,
sets AS (SELECT DISTINCT file_id, repo_name, path, package_name FROM imports),
pairs AS (
  SELECT a.package_name AS package_a, b.package_name AS package_b, count(*) AS n_files
  FROM sets a JOIN sets b USING (file_id, repo_name, path) WHERE a.package_name < b.package_name GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY n_files DESC, package_a, package_b) AS rank, package_a, package_b, n_files
FROM pairs ORDER BY rank LIMIT 50
"""

MODULE_USE_BY_QUARTER = PIPELINE.rstrip() + """,
files AS (
  SELECT repo_name, content, last_updated >= DATE '2022-01-01' AS late FROM repo_file_contents
  WHERE suffix(path, '.py') AND last_updated BETWEEN DATE '2021-10-01' AND DATE '2022-03-31'
),
modules AS (
  SELECT DISTINCT late, repo_name,
         regexp_extract(CASE WHEN starts_with(line, 'import ') THEN substr(line, 8) ELSE substr(line, 6) END,
                        '^\\s*([A-Za-z0-9_]+)', 1) AS module
  FROM (SELECT late, repo_name, unnest(string_split(content, chr(10))) AS line FROM files)
  WHERE starts_with(line, 'import ') OR starts_with(line, 'from ')
),
sizes AS (SELECT count(DISTINCT repo_name) FILTER (NOT late) AS early, count(DISTINCT repo_name) FILTER (late) AS late FROM files)
SELECT module, count(*) FILTER (NOT m.late) AS repos_before, count(*) FILTER (m.late) AS repos_after,
       count(*) FILTER (NOT m.late) / nullif((SELECT early FROM sizes), 0) AS share_before,
       count(*) FILTER (m.late) / nullif((SELECT late FROM sizes), 0) AS share_after
FROM modules m WHERE module <> '' GROUP BY module
"""

CODE_SEARCH_INDEX = PIPELINE.rstrip() + """,
bodies AS (SELECT DISTINCT ON (file_id) file_id, regexp_extract_all(content, '[A-Za-z0-9_]+') AS terms FROM py WHERE content IS NOT NULL),
placed AS (SELECT file_id, unnest(terms) AS term, unnest(range(len(terms))) AS place FROM bodies)
SELECT term, file_id, list(place ORDER BY place) AS positions FROM placed GROUP BY term, file_id
"""

BY_QUERY = {
    "python_repos": PYTHON_REPOS,
    "repo_last_updated": REPO_LAST_UPDATED,
    "repo_file_contents": REPO_FILE_CONTENTS,
    "sample_file_contents": SAMPLE_FILE_CONTENTS,
    "sample_file_contents_test_run": SAMPLE_FILE_CONTENTS_TEST_RUN,
    "export_sample_parquet": SAMPLE_FILE_CONTENTS,
    "date_partitioned_lake": LAKE_ROWS,
    "register_lake_table": LAKE_ROWS,
    "rerun_full_build": BUILT_LAKE_ROWS,
    "compact_lake": LAKE_ROWS,
    "read_lake_day": LAKE_DAY_2022_03_01,
    "python_filenames": PYTHON_FILENAMES,
    "package_imports": PACKAGE_IMPORTS,
    "run_quality_checks": QUALITY_CHECKS,
    "full_build": FULL_BUILD,
    "repo_count": REPO_COUNT,
    "files_by_type": FILES_BY_TYPE,
    "import_count": IMPORT_COUNT,
    "import_style_share": IMPORT_STYLE_SHARE,
    "phrase_count": PHRASE_COUNT,
    "top_filenames": TOP_FILENAMES,
    "top_packages": TOP_PACKAGES,
    "top_third_party_packages": TOP_THIRD_PARTY_PACKAGES,
    "files_per_repo": FILES_PER_REPO,
    "recent_repos": RECENT_REPOS,
    "high_water_mark": HIGH_WATER_MARK,
    "report_slice_top_packages": REPORT_SLICE_TOP_PACKAGES,
    "first_language_counts": FIRST_LANGUAGE_COUNTS,
    "language_bytes_totals": LANGUAGE_BYTES_TOTALS,
    "commits_per_repo": COMMITS_PER_REPO,
    "daily_commit_activity": DAILY_COMMIT_ACTIVITY,
    "hidden_future_repos": HIDDEN_FUTURE_REPOS,
    "python_repos_without_commits": PYTHON_REPOS_WITHOUT_COMMITS,
    "dangling_file_ids": DANGLING_FILE_IDS,
    "files_per_extension": FILES_PER_EXTENSION,
    "binary_share_per_repo": BINARY_SHARE_PER_REPO,
    "import_lines_per_file": IMPORT_LINES_PER_FILE,
    "relative_import_share": RELATIVE_IMPORT_SHARE,
    "package_repo_reach": PACKAGE_REPO_REACH,
    "top_packages_per_month": TOP_PACKAGES_PER_MONTH,
    "top_filenames_per_month": TOP_FILENAMES_PER_MONTH,
    "import_style_by_month": IMPORT_STYLE_BY_MONTH,
    "package_first_month": PACKAGE_FIRST_MONTH,
    "repo_top_package": REPO_TOP_PACKAGE,
    "shared_blob_reach": SHARED_BLOB_REACH,
    "phrase_files": PHRASE_FILES,
    "largest_python_files": LARGEST_PYTHON_FILES,
    "python_lines_per_repo": PYTHON_LINES_PER_REPO,
    "lake_roundtrip_check": LAKE_ROUNDTRIP_CHECK,
    "branch_mix": BRANCH_MIX,
    "first_parent_depth": FIRST_PARENT_DEPTH,
    "stream_package_counts": PACKAGE_COUNTS,
    "monthly_lake_summary": MONTHLY_LAKE_SUMMARY,
    "top_modules_by_repo_reach": TOP_MODULES_BY_REPO_REACH,
    "top_import_aliases": TOP_IMPORT_ALIASES,
    "top_package_pairs": TOP_PACKAGE_PAIRS,
    "monthly_commit_activity": MONTHLY_COMMIT_ACTIVITY,
    "repo_date_history": REPO_DATE_HISTORY,
    "repo_bus_factor": REPO_BUS_FACTOR,
    "contributor_retention": CONTRIBUTOR_RETENTION,
    "package_cooccurrence": PACKAGE_COOCCURRENCE,
    "module_use_by_quarter": MODULE_USE_BY_QUARTER,
    "code_search_index": CODE_SEARCH_INDEX,
}
