-- Viral-load distribution per calendar year: moments, percentiles and the four extremes at each end.
WITH v AS (SELECT CAST(year(d) AS INTEGER) AS year, r AS x FROM {{_labs}}
           WHERE exam = 'CARGA VIRAL' AND d IS NOT NULL AND r IS NOT NULL),
g AS (SELECT year, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS sd, var_samp(x) AS variance,
             list_sort(list(x)) AS xs FROM v GROUP BY year),
c AS (SELECT g.year, avg(power(v.x - g.mean, 2)) AS m2, avg(power(v.x - g.mean, 3)) AS m3,
             avg(power(v.x - g.mean, 4)) AS m4 FROM v JOIN g USING (year) GROUP BY g.year),
q AS (SELECT g.*, c.m2, c.m3, c.m4, p.p, g.n * p.p / 100.0 AS h
      FROM g JOIN c USING (year) CROSS JOIN (VALUES (1), (5), (10), (25), (50), (75), (90), (95), (99)) p(p)),
qq AS (SELECT year, p, CASE WHEN h = floor(h) THEN (xs[CAST(h AS BIGINT)] + xs[CAST(h AS BIGINT) + 1]) / 2.0
                            ELSE xs[CAST(ceil(h) AS BIGINT)] END AS val FROM q),
w AS (SELECT year, max(CASE WHEN p = 1 THEN val END) AS p1, max(CASE WHEN p = 5 THEN val END) AS p5,
             max(CASE WHEN p = 10 THEN val END) AS p10, max(CASE WHEN p = 25 THEN val END) AS p25,
             max(CASE WHEN p = 50 THEN val END) AS p50, max(CASE WHEN p = 75 THEN val END) AS p75,
             max(CASE WHEN p = 90 THEN val END) AS p90, max(CASE WHEN p = 95 THEN val END) AS p95,
             max(CASE WHEN p = 99 THEN val END) AS p99 FROM qq GROUP BY year)
SELECT g.year, CAST(g.n AS BIGINT) AS n, g.mean, g.sd, g.variance,
       c.m3 / power(c.m2, 1.5) AS skewness, c.m4 / power(c.m2, 2) AS kurtosis,
       w.p1, w.p5, w.p10, w.p25, w.p50, w.p75, w.p90, w.p95, w.p99,
       CASE WHEN g.n >= 1 THEN g.xs[1] END AS smallest_1, CASE WHEN g.n >= 2 THEN g.xs[2] END AS smallest_2,
       CASE WHEN g.n >= 3 THEN g.xs[3] END AS smallest_3, CASE WHEN g.n >= 4 THEN g.xs[4] END AS smallest_4,
       CASE WHEN g.n >= 1 THEN g.xs[g.n] END AS largest_1, CASE WHEN g.n >= 2 THEN g.xs[g.n - 1] END AS largest_2,
       CASE WHEN g.n >= 3 THEN g.xs[g.n - 2] END AS largest_3, CASE WHEN g.n >= 4 THEN g.xs[g.n - 3] END AS largest_4
FROM g JOIN c USING (year) JOIN w USING (year)
