SELECT *
FROM (SELECT request_id FROM risk_requests ANTI JOIN {{rejected_requests}} USING (request_id))
LEFT JOIN (
    SELECT request_id,
        max(numeric_value) FILTER (clean_key = 'cnt_children') AS cnt_children,
        max(numeric_value) FILTER (clean_key = 'amt_income_total') AS amt_income_total,
        max(numeric_value) FILTER (clean_key = 'amt_credit') AS amt_credit,
        max(numeric_value) FILTER (clean_key = 'amt_annuity') AS amt_annuity,
        max(numeric_value) FILTER (clean_key = 'amt_goods_price') AS amt_goods_price,
        max(numeric_value) FILTER (clean_key = 'days_birth') AS days_birth,
        max(numeric_value) FILTER (clean_key = 'days_employed') AS days_employed,
        max(numeric_value) FILTER (clean_key = 'days_id_issued') AS days_id_issued,
        max(numeric_value) FILTER (clean_key = 'own_car_age') AS own_car_age,
        max(numeric_value) FILTER (clean_key = 'region_rating') AS region_rating,
        max(numeric_value) FILTER (clean_key = 'flag_mobile') AS flag_mobile,
        max(numeric_value) FILTER (clean_key = 'flag_email') AS flag_email,
        max(numeric_value) FILTER (clean_key = 'ext_source_1') AS ext_source_1,
        max(numeric_value) FILTER (clean_key = 'ext_source_2') AS ext_source_2,
        max(numeric_value) FILTER (clean_key = 'ext_source_3') AS ext_source_3,
        max(numeric_value) FILTER (clean_key = 'ext_risk_score') AS ext_risk_score,
        max(numeric_value) FILTER (clean_key = 'home_area_avg') AS home_area_avg,
        max(numeric_value) FILTER (clean_key = 'home_floors_avg') AS home_floors_avg,
        max(numeric_value) FILTER (clean_key = 'cnt_inquiries_year') AS cnt_inquiries_year
    FROM {{clean_request_fields}}
    GROUP BY request_id
) USING (request_id)
