WITH figures AS (
    SELECT shift_hours, replace(party, '_', ' ') AS party,
           strftime(created_at + to_hours(shift_hours), '%Y-%m') AS month, sum(gross_premium_amount) AS figure
    FROM (SELECT *, unnest(range(-24, 25)) AS shift_hours FROM int_premium_rules)
    GROUP BY ALL
)
SELECT shift_hours, count(premium) AS cells, count(*) FILTER (abs(ifnull(figure, 0) - premium) < 0.01) AS matches,
       ifnull(sum(abs(ifnull(figure, 0) - premium)), 0) AS total_abs_gap
FROM range(-24, 25) AS shifts(shift_hours)
LEFT JOIN cleaned_closing AS c ON c.party IS NOT NULL AND c.month IS NOT NULL
LEFT JOIN figures USING (shift_hours, party, month)
GROUP BY shift_hours
