-- Score-matrix rows with each suite's column means subtracted.
WITH lens AS (
  SELECT suite, len(vals) AS l, count(*) AS n FROM score_grid WHERE vals IS NOT NULL GROUP BY suite, len(vals)
),
widths AS (SELECT suite, first(l ORDER BY n DESC, l ASC) AS width FROM lens GROUP BY suite),
kept AS (SELECT g.* FROM score_grid g JOIN widths w USING (suite) WHERE len(g.vals) = w.width),
cells AS (
  SELECT suite, row_id, model_id, (generate_subscripts(vals, 1) - 1)::INTEGER AS pos, unnest(vals) AS value
  FROM kept
),
means AS (SELECT suite, pos, avg(value::DOUBLE) AS m, count(value) AS n FROM cells GROUP BY suite, pos)
SELECT row_id, suite, list(value::DOUBLE - m ORDER BY pos) AS centered
FROM cells JOIN means USING (suite, pos)
GROUP BY row_id, suite
