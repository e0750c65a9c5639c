-- Per reading period and posting month: billed readings and consumption posted by the end of that month.
WITH billed AS (
    SELECT DISTINCT * FROM ub_meter_hist WHERE billed = 1 AND reading_period IS NOT NULL
), months AS (
    SELECT DISTINCT reading_year, reading_period, date_trunc('month', posted_at::TIMESTAMP)::DATE AS posted_month FROM billed
)
SELECT m.reading_year, m.reading_period, m.posted_month,
       count(*) FILTER (b.posted_at::TIMESTAMP >= m.posted_month) AS new_readings,
       count(*) AS readings, sum(b.consumption) AS consumption,
       count(*) / (SELECT count(*) FROM billed a WHERE a.reading_year = m.reading_year AND a.reading_period = m.reading_period) AS share
FROM months m JOIN billed b ON b.reading_year = m.reading_year AND b.reading_period = m.reading_period
     AND b.posted_at::TIMESTAMP < m.posted_month + INTERVAL 1 MONTH
GROUP BY m.reading_year, m.reading_period, m.posted_month
