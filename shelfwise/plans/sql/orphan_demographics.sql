-- Customer and demographics-key pairs whose key has no demographics row.
SELECT DISTINCT c_customer_sk, c_current_cdemo_sk FROM customer_extract
WHERE c_current_cdemo_sk IS NOT NULL AND c_current_cdemo_sk NOT IN (SELECT cd_demo_sk FROM customer_demographics)
