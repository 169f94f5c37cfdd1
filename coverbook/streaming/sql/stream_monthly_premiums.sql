SELECT * FROM mart_monthly_premiums
