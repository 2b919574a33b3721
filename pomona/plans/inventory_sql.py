"""Reference SQL (DuckDB dialect) for the listing and feature-store jobs.

Each constant states what the job of the same name in ``inventory`` or
``features`` returns, over the tables registered as views under their
names. Tests run both and compare.
"""

_JPG = "regexp_matches(string_split(path, '/')[-1], '^[^/]*\\.jpg$')"
_CLASS = "CASE WHEN len(string_split(path, '/')) = 6 THEN string_split(path, '/')[5] END"
_FINITE = "NOT list_bool_or(list_transform(features, lambda x: isnan(x) OR isinf(x)))"
_USABLE = f"""
  SELECT f.* FROM image_features f JOIN feature_models m USING (model)
  WHERE f.features IS NOT NULL AND len(f.features) = m.dim AND {_FINITE}"""

IMAGE_PATHS_SQL = f"SELECT path FROM image_files WHERE {_JPG}"

PATH_LABELS_SQL = """
SELECT path,
  CASE WHEN len(string_split(path, '/')) >= 5 THEN string_split(path, '/')[5] END AS label,
  CASE WHEN len(string_split(path, '/')) >= 2 THEN string_split(path, '/')[-2] END AS parent
FROM image_files"""

DISTINCT_CLASSES_SQL = f"SELECT DISTINCT {_CLASS} AS class FROM image_files WHERE {_JPG} AND len(string_split(path, '/')) = 6"

CLASS_COUNTS_SQL = f"""
SELECT {_CLASS} AS class, count(*) AS files, sum(length) AS bytes FROM image_files WHERE {_JPG} GROUP BY 1"""

DATASET_INVENTORY_SQL = f"""
SELECT string_split(path, '/')[4] AS dataset, count(*) AS files,
  count(*) FILTER (WHERE {_JPG}) AS jpg_files, sum(length) AS bytes,
  count(DISTINCT CASE WHEN {_JPG} THEN {_CLASS} END) AS classes,
  min(modificationTime) AS first_modified, max(modificationTime) AS last_modified
FROM image_files GROUP BY 1"""

DUPLICATE_CONTENT_SQL = f"""
WITH j AS (SELECT path, content FROM image_files WHERE {_JPG} AND length > 0),
g AS (SELECT content, count(*) AS group_size, min(path) AS group_path FROM j GROUP BY content HAVING count(*) >= 2)
SELECT j.path, g.group_path, g.group_size FROM j JOIN g USING (content)"""

CLASS_CONTENT_COUNTS_SQL = f"""
SELECT {_CLASS} AS class, count(*) AS files, count(DISTINCT content) AS distinct_contents
FROM image_files WHERE {_JPG} AND length > 0 GROUP BY 1"""

ORPHAN_FEATURES_SQL = """
SELECT path, model, count(*) AS n_rows, max(extracted_at) AS last_extracted
FROM image_features WHERE path NOT IN (SELECT path FROM image_files) GROUP BY path, model"""

STALE_FEATURES_SQL = f"""
WITH u AS ({_USABLE} AND f.model = 'cnn_a_pool'),
l AS (SELECT path, max(extracted_at) AS extracted_at FROM u GROUP BY path)
SELECT l.path, l.extracted_at, i.modificationTime FROM l JOIN image_files i USING (path)
WHERE l.extracted_at < i.modificationTime"""

MISSING_FEATURES_SQL = f"""
WITH u AS ({_USABLE} AND f.model = 'cnn_a_pool')
SELECT path, modificationTime, length FROM image_files
WHERE {_JPG} AND length > 0 AND path NOT IN (SELECT path FROM u)"""

FEATURE_STATUS_SQL = f"""
SELECT f.path, f.model, f.extracted_at,
  CASE WHEN f.features IS NULL THEN 'null'
       WHEN m.model IS NULL THEN 'unknown_model'
       WHEN len(f.features) <> m.dim THEN 'wrong_length'
       WHEN NOT ({_FINITE}) THEN 'not_finite' ELSE 'ok' END AS status,
  len(f.features)::INTEGER AS length
FROM image_features f LEFT JOIN feature_models m USING (model)"""

LATEST_FEATURES_SQL = f"""
WITH u AS ({_USABLE}),
l AS (SELECT path, model, max(extracted_at) AS extracted_at FROM u GROUP BY path, model)
SELECT DISTINCT u.path, u.model, u.extracted_at, u.features FROM u JOIN l USING (path, model, extracted_at)"""

FORMULA_PROJECTION_SQL = f"""
WITH u AS ({_USABLE}),
e AS (SELECT path, model, extracted_at, rowid_ AS r, unnest(features) AS v, generate_subscripts(features, 1) - 1 AS i
      FROM (SELECT *, row_number() OVER () AS rowid_ FROM u))
SELECT path, model, extracted_at,
  sum(v::DOUBLE * (((i * 1 + 0) % 11) - 5)) AS P1,
  sum(v::DOUBLE * (((i * 2 + 3) % 11) - 5)) AS P2
FROM e GROUP BY r, path, model, extracted_at"""

DENSE_RELU_SQL = f"""
WITH u AS ({_USABLE}),
e AS (SELECT path, model, extracted_at, rowid_ AS r, unnest(features) AS v, generate_subscripts(features, 1) - 1 AS i
      FROM (SELECT *, row_number() OVER () AS rowid_ FROM u)),
o AS (SELECT r, path, model, extracted_at, j, greatest(0, sum(v::DOUBLE * (((i * (j + 1) + 3 * j) % 11) - 5)))::FLOAT AS out
      FROM e CROSS JOIN range(8) t(j) GROUP BY r, path, model, extracted_at, j)
SELECT path, model, extracted_at, list(out ORDER BY j) AS outputs FROM o GROUP BY r, path, model, extracted_at"""

COLUMN_STATS_SQL = f"""
WITH u AS ({_USABLE}),
l AS (SELECT path, model, max(extracted_at) AS extracted_at FROM u GROUP BY path, model),
k AS (SELECT DISTINCT u.path, u.model, u.features FROM u JOIN l USING (path, model, extracted_at)),
e AS (SELECT model, unnest(features)::DOUBLE AS v, generate_subscripts(features, 1) - 1 AS dim FROM k)
SELECT model, dim::INTEGER AS dim, count(*) AS n, avg(v) AS mean,
  CASE WHEN count(*) >= 2 THEN var_samp(v) END AS variance,
  avg(CASE WHEN v = 0 THEN 1.0 ELSE 0.0 END) AS zero_fraction
FROM e GROUP BY model, dim"""

FEATURE_COVERAGE_SQL = f"""
WITH i AS (SELECT path, {_CLASS} AS class FROM image_files WHERE {_JPG} AND length > 0),
t AS (SELECT class, count(*) AS files FROM i GROUP BY class),
c AS (SELECT u.model, i.class, count(*) AS covered
      FROM (SELECT DISTINCT path, model FROM ({_USABLE})) u JOIN i USING (path) GROUP BY u.model, i.class)
SELECT m.model, t.class, t.files, coalesce(c.covered, 0) AS covered, coalesce(c.covered, 0) / t.files AS coverage
FROM t CROSS JOIN feature_models m LEFT JOIN c ON c.model = m.model AND c.class IS NOT DISTINCT FROM t.class"""

INVENTORY_SQL = {
    "validate_features": FEATURE_STATUS_SQL,
    "latest_features": LATEST_FEATURES_SQL,
    "matrix_project": FORMULA_PROJECTION_SQL,
    "batch_infer": DENSE_RELU_SQL,
    "feature_column_stats": COLUMN_STATS_SQL,
}
