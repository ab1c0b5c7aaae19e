SELECT * FROM applications WHERE code_gender IS DISTINCT FROM 'XNA'
