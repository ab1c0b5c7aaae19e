-- One row per applicant and text column.
SELECT sk_id_curr, unnest(range(8)) AS column_no, unnest(names) AS column_name,
    coalesce(unnest(texts), 'nan') AS category
FROM (
    SELECT
        sk_id_curr,
        ['code_gender', 'name_contract_type', 'flag_own_car', 'name_income_type',
         'name_education_type', 'name_family_status', 'occupation_type', 'employer_sector']
            AS names,
        [code_gender, name_contract_type, flag_own_car, name_income_type,
         name_education_type, name_family_status, occupation_type, employer_sector] AS texts
    FROM applications
)
