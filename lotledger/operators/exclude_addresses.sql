-- Lots whose service address names neither a sewer nor a hydrant site.
SELECT lot_no, service_address FROM (
    SELECT lot_no, trim(left(coalesce(street_number, ''), 20) || ' ' || coalesce(street_directional, '') || ' ' || coalesce(street_name, '')
        || CASE WHEN addr_2 IS NOT NULL AND regexp_matches(addr_2, '[^ ]') THEN ' ' || addr_2 ELSE '' END, ' ') AS service_address FROM lot
)
WHERE strpos(upper(service_address), 'SEWER') = 0 AND strpos(upper(service_address), 'HYDRANT') = 0
