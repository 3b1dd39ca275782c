-- Distinct (family, label) pairs over the registry's class labels.
SELECT DISTINCT family, label
FROM (SELECT family, unnest(class_labels) AS label FROM models)
WHERE label IS NOT NULL
