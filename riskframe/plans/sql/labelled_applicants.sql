SELECT * FROM {{eligible_applicants}} WHERE target IN (0, 1)
