WITH ${prepared_days}, ${layout}
SELECT trace_date, place::INTEGER AS position, split_part(definition, ' ', 1) AS column_name,
    split_part(definition, ' ', 2) AS column_type
FROM prepared_days, feature_columns
