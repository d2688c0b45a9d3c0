-- Holds per pickup location and UTC day, beside those of the same weekday one week earlier.
WITH dated AS (
    SELECT pickup_location_code,
           date_from_unix_date(CAST(floor(unix_seconds(placed_gmt) / 86400) AS INT)) AS placed_date
    FROM hold_request
    WHERE placed_gmt IS NOT NULL
),
daily AS (
    SELECT pickup_location_code, placed_date, count(*) AS holds
    FROM dated
    GROUP BY pickup_location_code, placed_date
)
SELECT today.*, coalesce(earlier.holds, 0) AS holds_week_before
FROM daily AS today
LEFT JOIN daily AS earlier
       ON earlier.pickup_location_code <=> today.pickup_location_code
      AND earlier.placed_date = date_sub(today.placed_date, 7)
