SELECT id, label AS violation_name, text FROM training_rows
