-- One row per lot: category and the one-line service address.
SELECT lot_no, misc_2 AS st_category,
       trim(left(coalesce(street_number, ''), 20) || ' ' || coalesce(street_directional, '') || ' ' || coalesce(street_name, '')
        || CASE WHEN addr_2 IS NOT NULL AND regexp_matches(addr_2, '[^ ]') THEN ' ' || addr_2 ELSE '' END, ' ') AS service_address,
       city, state, zip
FROM lot
