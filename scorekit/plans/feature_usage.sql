-- Models declaring each feature name.
WITH f AS (SELECT DISTINCT model_id, feature FROM (SELECT model_id, unnest(features) AS feature FROM models))
SELECT feature, count(*) AS n_models FROM f WHERE feature IS NOT NULL GROUP BY feature
