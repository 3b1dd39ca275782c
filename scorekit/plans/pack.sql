-- Per model: an info record, the input shape as a list and the sorted label set.
SELECT model_id,
       {'name': model_name, 'family': family, 'threshold': config.threshold} AS info,
       CASE WHEN input_shape IS NULL THEN NULL
            ELSE [input_shape.height, input_shape.width, input_shape.channels] END AS shape,
       CASE WHEN class_labels IS NULL THEN NULL
            ELSE list_sort(list_distinct(list_filter(class_labels, lambda x: x IS NOT NULL))) END AS label_set
FROM models
