-- Lots whose full-address key equals the typed address, trimmed and upper-cased.
SELECT lot_no, service_address FROM (
    SELECT lot_no, trim(left(coalesce(street_number, ''), 20) || ' ' || coalesce(street_directional, '') || ' ' || coalesce(street_name, '')
        || CASE WHEN addr_2 IS NOT NULL AND regexp_matches(addr_2, '[^ ]') THEN ' ' || addr_2 ELSE '' END, ' ') AS service_address,
           CASE WHEN city IS NULL OR state IS NULL OR zip IS NULL THEN NULL ELSE
           upper(trim(trim(left(coalesce(street_number, ''), 20) || ' ' || coalesce(street_directional, '') || ' ' || coalesce(street_name, '')
        || CASE WHEN addr_2 IS NOT NULL AND regexp_matches(addr_2, '[^ ]') THEN ' ' || addr_2 ELSE '' END, ' ') || ' ' || city || ' ' || state || ' ' || zip, ' ')) END AS address_key
    FROM lot
)
WHERE address_key = upper(trim(' 2200 n harbor view blvd master metered complex bayton ca 95001 ', ' '))
