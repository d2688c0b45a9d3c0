-- How many items at exactly :location have each status, and how many of those are on loan.
SELECT item.item_status_code,
       count(*) AS items,
       count(loan.item_record_id) AS on_loan
FROM item_record AS item
LEFT JOIN checkout AS loan ON loan.item_record_id = item.id
WHERE item.location_code = :location
GROUP BY item.item_status_code
