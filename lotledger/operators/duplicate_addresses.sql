-- Full-address keys held by two or more lots.
SELECT address_key, count(*) AS lots, min(lot_no) AS min_lot_no, max(lot_no) AS max_lot_no FROM (
    SELECT lot_no,
           CASE WHEN city IS NULL OR state IS NULL OR zip IS NULL THEN NULL ELSE
           upper(trim(trim(left(coalesce(street_number, ''), 20) || ' ' || coalesce(street_directional, '') || ' ' || coalesce(street_name, '')
        || CASE WHEN addr_2 IS NOT NULL AND regexp_matches(addr_2, '[^ ]') THEN ' ' || addr_2 ELSE '' END, ' ') || ' ' || city || ' ' || state || ' ' || zip, ' ')) END AS address_key
    FROM lot
)
WHERE address_key IS NOT NULL
GROUP BY address_key
HAVING count(*) >= 2
