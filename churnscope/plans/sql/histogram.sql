, v AS (SELECT amount AS x FROM valid),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / 50.0 AS w FROM v),
b AS (SELECT LEAST(CAST(floor((x - lo) / w) AS INTEGER) + 1, 50) AS bin FROM v, s)
SELECT 'amount' AS column_name, g.bin, s.lo + (g.bin - 1) * s.w AS lo,
       CASE WHEN g.bin = 50 THEN s.hi ELSE s.lo + g.bin * s.w END AS hi,
       coalesce(c.cnt, 0) AS count, coalesce(c.cnt, 0) / (s.n * s.w) AS density
FROM s, (SELECT range + 1 AS bin FROM range(50)) g
LEFT JOIN (SELECT bin, count(*) AS cnt FROM b GROUP BY bin) c ON c.bin = g.bin
