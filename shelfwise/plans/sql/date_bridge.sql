-- Source date key to calendar date; keys sharing a date are kept.
SELECT d_date_sk, cal_dt FROM date_dim
