-- Per lot: the other lots whose address has the same numbers and is at most two edits away.
WITH texts AS (
    SELECT lot_no, trim(regexp_replace(upper(service_address || ' ' || coalesce(city, '')), '[ \t]+', ' ', 'g'), ' ') AS text
    FROM {{lot_addresses}}
    WHERE lot_no IN (SELECT lot_no FROM lot WHERE regexp_matches(street_number, '[0-9]'))
), numbered AS (
    SELECT *, array_to_string(regexp_extract_all(text, '[0-9]+'), ' ') AS numbers FROM texts
), pairs AS (
    SELECT a.lot_no, b.lot_no AS other, levenshtein(a.text, b.text) AS edits
    FROM numbered a JOIN numbered b ON a.numbers = b.numbers AND a.lot_no <> b.lot_no
)
SELECT lot_no, count(*) AS similar_lots, arg_min(other, (edits, other)) AS nearest_lot_no, min(edits) AS edits
FROM pairs WHERE edits <= 2 GROUP BY lot_no
