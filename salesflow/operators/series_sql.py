"""DuckDB statements of what the series operators return, used to check the Spark jobs."""

_OBSERVED = """
WITH valid AS (SELECT DISTINCT * FROM train_features
               WHERE PRODUCTLINE IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12),
obs AS (SELECT PRODUCTLINE AS key, make_date(year, month, 1) AS ds, sum(CAST(monthly_sales AS DOUBLE)) AS y
        FROM valid GROUP BY 1, 2),
bounds AS (SELECT key, min(ds) AS lo, max(ds) AS hi FROM obs GROUP BY 1),
filled AS (SELECT b.key, CAST(g.ds AS DATE) AS ds
           FROM bounds b, LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS ds) g),
series AS (SELECT f.key, f.ds, coalesce(o.y, 0.0) AS y, o.y IS NOT NULL AS observed
           FROM filled f LEFT JOIN obs o ON o.key = f.key AND o.ds = f.ds)
"""

MONTHLY_SERIES_SQL = _OBSERVED + "SELECT key, ds, y, observed FROM series"

SELECT_SMOOTHING_MODEL_SQL = _OBSERVED + """
SELECT key, CAST(count(*) FILTER (WHERE observed) AS BIGINT) AS n_obs,
       CASE WHEN count(*) FILTER (WHERE observed) >= 24 THEN 'holt_winters' ELSE 'holt_linear' END AS model,
       CASE WHEN count(*) FILTER (WHERE observed) < 2 THEN 'too_short' ELSE 'ok' END AS status
FROM series GROUP BY 1
"""

SERIES_PROFILE_SQL = """
WITH rows AS (SELECT *, count(*) AS copies FROM train_features GROUP BY ALL),
months AS (SELECT PRODUCTLINE, year, month, sum(copies) AS n, count(*) AS d FROM rows GROUP BY 1, 2, 3)
SELECT PRODUCTLINE,
       CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(n) FILTER (WHERE year IS NULL OR month IS NULL), 0) AS BIGINT) AS n_undated,
       CAST(coalesce(sum(n - d) FILTER (WHERE year IS NOT NULL AND month IS NOT NULL), 0) AS BIGINT) AS n_repeats,
       CAST(count(*) FILTER (WHERE year IS NOT NULL AND month IS NOT NULL) AS BIGINT) AS n_months,
       min(make_date(year, month, 1)) AS first_month,
       max(make_date(year, month, 1)) AS last_month,
       CAST(CASE WHEN min(make_date(year, month, 1)) IS NOT NULL THEN
            date_diff('month', min(make_date(year, month, 1)), max(make_date(year, month, 1))) + 1
            - count(*) FILTER (WHERE year IS NOT NULL AND month IS NOT NULL) END AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE year IS NOT NULL AND month IS NOT NULL AND d >= 2) AS BIGINT) AS n_conflicts
FROM months GROUP BY 1
"""

TREND_MONTH_EFFECTS_FIT_SQL = _OBSERVED + """
, t AS (SELECT key, ds, y, observed, month(ds) AS moy,
               CAST(date_diff('month', min(ds) OVER (PARTITION BY key), ds) + 1 AS DOUBLE) AS t FROM series),
d AS (SELECT *, t - avg(t) OVER (PARTITION BY key, moy) AS dt, y - avg(y) OVER (PARTITION BY key, moy) AS dy,
             avg(t) OVER (PARTITION BY key, moy) AS tm, avg(y) OVER (PARTITION BY key, moy) AS ym FROM t),
k AS (SELECT key, count(*) FILTER (WHERE observed) AS n_obs,
             CASE WHEN sum(dt * dt) <> 0 THEN sum(dt * dy) / sum(dt * dt) END AS slope FROM d GROUP BY 1),
m AS (SELECT DISTINCT key, moy, tm, ym FROM d),
e AS (SELECT k.key, list(m.ym - k.slope * m.tm ORDER BY g.i) AS effects
      FROM k CROSS JOIN (SELECT range AS i FROM range(1, 13)) g
      LEFT JOIN m ON m.key = k.key AND m.moy = g.i
      GROUP BY k.key)
SELECT k.key, CAST(k.n_obs AS BIGINT) AS n_obs, k.slope, e.effects
FROM k JOIN e ON e.key = k.key WHERE k.n_obs >= 2
"""
