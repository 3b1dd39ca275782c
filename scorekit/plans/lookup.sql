-- The threshold field of each model's config record.
SELECT model_id, config.threshold AS threshold FROM models
