SELECT user_id, product_group_key, calendar_date,
       format('{}|{}|{}', user_id, product_group_key, calendar_date) AS customer_day,
       count(*) AS row_count, sum(daily_premium) AS daily_premium
FROM contract_days
GROUP BY ALL
HAVING count(*) > 1
