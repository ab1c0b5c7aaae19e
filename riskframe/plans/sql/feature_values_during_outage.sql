SELECT * FROM {{feature_values}} WHERE NOT regexp_matches(column_name, '^(buro|active|closed|cc)_')
