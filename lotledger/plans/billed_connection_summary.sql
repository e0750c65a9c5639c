-- Billed summary of reading year 2026, period 2: one row per billed account and lot.
WITH addresses AS (
    SELECT lot_no, misc_2 AS st_category, trim(left(coalesce(street_number, ''), 20) || ' ' || coalesce(street_directional, '') || ' ' || coalesce(street_name, '')
        || CASE WHEN addr_2 IS NOT NULL AND regexp_matches(addr_2, '[^ ]') THEN ' ' || addr_2 ELSE '' END, ' ') AS service_address, city, state, zip,
           CASE WHEN city IS NULL OR state IS NULL OR zip IS NULL THEN NULL ELSE
        upper(trim(trim(left(coalesce(street_number, ''), 20) || ' ' || coalesce(street_directional, '') || ' ' || coalesce(street_name, '')
        || CASE WHEN addr_2 IS NOT NULL AND regexp_matches(addr_2, '[^ ]') THEN ' ' || addr_2 ELSE '' END, ' ') || ' ' || city || ' ' || state || ' ' || zip, ' ')) END AS address_key
    FROM lot
),
firsts AS (
    SELECT lot_no, min(connect_date) AS first_connection_date FROM ub_master WHERE lot_no IS NOT NULL GROUP BY lot_no
),
models AS (
    SELECT d.ub_device_id, d.serial_no, t.manufacturer, t.model_no, t.device_size, t.meter_type
    FROM ub_device d LEFT JOIN ub_device_type t ON t.ub_device_type_id = d.ub_device_type_id
),
billed_lots AS (
    SELECT m.lot_no
    FROM (SELECT DISTINCT cust_no, cust_sequence FROM ub_meter_hist
          WHERE reading_year = 2026 AND reading_period = 2 AND billed = 1) b
    JOIN (SELECT DISTINCT cust_no, cust_sequence, lot_no FROM ub_master WHERE lot_no IS NOT NULL) m
      ON m.cust_no = b.cust_no AND m.cust_sequence = b.cust_sequence
),
shown AS (
    SELECT * FROM (
        SELECT lot_no, CASE WHEN cust_no IS NULL OR cust_sequence IS NULL THEN NULL ELSE
        lpad(CASE WHEN length(CAST(cust_no AS VARCHAR)) > 6 THEN '*' ELSE CAST(cust_no AS VARCHAR) END, 6, '0') || '-' ||
        lpad(CASE WHEN length(CAST(cust_sequence AS VARCHAR)) > 3 THEN '*' ELSE CAST(cust_sequence AS VARCHAR) END, 3, '0') END AS account_no, connect_date, final_date,
               row_number() OVER (PARTITION BY lot_no ORDER BY connect_date DESC NULLS LAST, ub_master_id DESC) AS rn
        FROM ub_master WHERE lot_no IS NOT NULL AND upper(rtrim(coalesce(acct_status, ''), ' ')) = 'ACTIVE') WHERE rn = 1
),
meter AS (
    SELECT * FROM (
        SELECT c.lot_no, c.install_date, c.ub_device_id,
               row_number() OVER (PARTITION BY c.lot_no ORDER BY c.ub_meter_con_id DESC) AS rn
        FROM ub_meter_con c JOIN ub_device d ON d.ub_device_id = c.ub_device_id
        WHERE c.ub_meter_con_id IS NOT NULL AND c.lot_no IS NOT NULL AND c.remove_date IS NULL
          AND d.active = 1 AND strpos(upper(coalesce(d.serial_no, '')), '-S') = 0) WHERE rn = 1
)
SELECT a.lot_no, a.service_address, a.city, a.state, a.zip AS zip_code,
       strftime(f.first_connection_date, '%m/%d/%Y') AS first_connection_date,
       s.account_no AS latest_active_account,
       strftime(s.connect_date, '%m/%d/%Y') AS latest_account_start_date,
       strftime(s.final_date, '%m/%d/%Y') AS latest_account_end_date,
       strftime(mt.install_date, '%m/%d/%Y') AS meter_install_date,
       md.serial_no AS meter_serial_number, md.manufacturer AS meter_manufacturer, md.model_no AS meter_model,
       md.device_size AS meter_size, md.meter_type AS meter_type
FROM billed_lots p
JOIN addresses a ON a.lot_no = p.lot_no
LEFT JOIN firsts f ON f.lot_no = p.lot_no
LEFT JOIN shown s ON s.lot_no = p.lot_no
LEFT JOIN meter mt ON mt.lot_no = p.lot_no
LEFT JOIN models md ON md.ub_device_id = mt.ub_device_id

