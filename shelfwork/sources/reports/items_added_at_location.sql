-- The items at exactly :location that were created on or after the UTC day :first_day.
SELECT id AS item_id,
       location_code,
       barcode,
       date_from_unix_date(CAST(floor(unix_seconds(record_creation_date_gmt) / 86400) AS INT))
           AS created_date
FROM item_record
WHERE location_code = :location
  AND record_creation_date_gmt >= timestamp_seconds(unix_date(CAST(:first_day AS DATE)) * 86400L)
