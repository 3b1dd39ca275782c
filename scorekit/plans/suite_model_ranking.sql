-- Per suite the ten models furthest above the column averages.
WITH lens AS (
  SELECT suite, len(vals) AS l, count(*) AS n FROM score_grid WHERE vals IS NOT NULL GROUP BY suite, len(vals)
),
widths AS (SELECT suite, first(l ORDER BY n DESC, l ASC) AS width FROM lens GROUP BY suite),
kept AS (SELECT g.* FROM score_grid g JOIN widths w USING (suite) WHERE len(g.vals) = w.width),
cells AS (
  SELECT suite, row_id, model_id, (generate_subscripts(vals, 1) - 1)::INTEGER AS pos, unnest(vals) AS value
  FROM kept
),
means AS (SELECT suite, pos, avg(value::DOUBLE) AS m, count(value) AS n FROM cells GROUP BY suite, pos),
r AS (SELECT suite, model_id, count(*) AS n_rows FROM kept GROUP BY suite, model_id),
c AS (
  SELECT suite, model_id, count(value) AS n_cells, avg(value::DOUBLE - m) AS advantage
  FROM cells JOIN means USING (suite, pos) GROUP BY suite, model_id
),
a AS (SELECT suite, model_id, n_rows, coalesce(n_cells, 0) AS n_cells, advantage
      FROM r LEFT JOIN c USING (suite, model_id) WHERE advantage IS NOT NULL)
SELECT * FROM (
  SELECT suite, row_number() OVER (PARTITION BY suite ORDER BY advantage DESC, model_id)::INTEGER AS rank,
         model_id, n_rows, n_cells, advantage
  FROM a) WHERE rank <= 10
