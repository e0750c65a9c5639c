-- Per account: the split of its periods with the largest surplus of rises or falls between both sides.
WITH uses AS (
    SELECT cust_no, cust_sequence, reading_year, reading_period, round(sum(consumption), 3) AS use,
           row_number() OVER (PARTITION BY cust_no, cust_sequence ORDER BY reading_year, reading_period) AS place,
           count(*) OVER (PARTITION BY cust_no, cust_sequence) AS periods
    FROM (SELECT DISTINCT * FROM ub_meter_hist WHERE reading_period IS NOT NULL AND consumption IS NOT NULL)
    GROUP BY cust_no, cust_sequence, reading_year, reading_period
), splits AS (
    SELECT s.cust_no, s.cust_sequence, s.place, abs(sum(sign(b.use - a.use))) AS score
    FROM uses s
    JOIN uses a ON a.cust_no = s.cust_no AND a.cust_sequence = s.cust_sequence AND a.place <= s.place
    JOIN uses b ON b.cust_no = s.cust_no AND b.cust_sequence = s.cust_sequence AND b.place > s.place
    GROUP BY s.cust_no, s.cust_sequence, s.place
), best AS (
    SELECT cust_no, cust_sequence, max(score) AS score, arg_max(place, (score, -place)) AS place
    FROM splits GROUP BY cust_no, cust_sequence
)
SELECT u.cust_no, u.cust_sequence, max(u.periods)::INT AS periods,
       max(u.reading_year) FILTER (u.place = b.place + 1) AS change_year,
       max(u.reading_period) FILTER (u.place = b.place + 1) AS change_period,
       median(u.use) FILTER (u.place <= b.place) AS use_before,
       median(u.use) FILTER (u.place > b.place) AS use_after,
       least(1.0, 2 * exp(-6 * max(b.score) ^ 2 / (max(u.periods) ^ 3 + max(u.periods) ^ 2))) AS p_value
FROM uses u JOIN best b ON b.cust_no = u.cust_no AND b.cust_sequence = u.cust_sequence
GROUP BY u.cust_no, u.cust_sequence
