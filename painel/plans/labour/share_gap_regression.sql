-- after: jobs_silver
, pts AS (SELECT share_pct AS x, gap_pct AS y FROM female_share WHERE share_pct IS NOT NULL AND gap_pct IS NOT NULL),
agg AS (
    SELECT COUNT(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2,
           var_pop(x) AS vx, var_pop(y) AS vy
    FROM pts
)
SELECT n,
       CASE WHEN n >= 2 AND vx > 0 THEN slope END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN intercept END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r2 END AS r2
FROM agg
