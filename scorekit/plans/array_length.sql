-- Number of declared features per model.
SELECT model_id, len(features)::INTEGER AS n_features FROM models
