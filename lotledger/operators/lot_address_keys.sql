-- One row per lot: the upper-cased full address, null when city, state or zip is.
SELECT lot_no,
       CASE WHEN city IS NULL OR state IS NULL OR zip IS NULL THEN NULL ELSE
       upper(trim(trim(left(coalesce(street_number, ''), 20) || ' ' || coalesce(street_directional, '') || ' ' || coalesce(street_name, '')
        || CASE WHEN addr_2 IS NOT NULL AND regexp_matches(addr_2, '[^ ]') THEN ' ' || addr_2 ELSE '' END, ' ') || ' ' || city || ' ' || state || ' ' || zip, ' ')) END AS address_key
FROM lot
