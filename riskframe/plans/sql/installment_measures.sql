SELECT sk_id_prev, sk_id_curr, num_instalment_number, payment_perc, payment_diff, dpd, dbd
FROM {{measured_payments}}
