-- The 20 account keys with the most reading rows; ties by customer number, then sequence.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, cust_no, cust_sequence) AS INTEGER) AS rank,
           cust_no, cust_sequence, count(*) AS reading_rows
    FROM ub_meter_hist
    GROUP BY cust_no, cust_sequence
)
WHERE rank <= 20
