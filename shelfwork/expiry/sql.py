"""Reference SQL defining the expected results of the card-expiry queries at the sample run time."""

_IS_ELIGIBLE = """
ptype_code IN (1, 2, 3, 4, 5, 6, 7, 8, 10, 11, 12, 110,
               301, 302, 303, 304, 305, 306, 307, 308, 310, 311, 312)
"""
_IS_DUE = "expiry_date = DATE '2024-02-29'"

_PATRONS_SQL = """
SELECT id AS patron_id, ptype_code, coalesce(len(fullnames), 0) AS name_count,
       CAST(timezone('UTC', expiration_date_gmt) AS DATE) AS expiry_date,
       strftime(expiry_date, '%b %d, %Y') AS expiration_text,
       list_min(list_transform(fullnames, lambda entry: entry.first_name)) AS first_name,
       list_min(list_transform(fullnames, lambda entry: entry.last_name)) AS last_name
FROM patron_record
"""

_EMAILS_SQL = """
SELECT record_id AS patron_id, field_content AS email FROM varfield WHERE varfield_type_code = 'z'
"""

_CARDS_SQL = f"""
SELECT *, name_count > 0 AND coalesce(replace(email, ' ', ''), '') <> '' AS is_reachable
FROM ({_PATRONS_SQL})
LEFT JOIN (SELECT patron_id, min(email) AS email, true AS has_field FROM ({_EMAILS_SQL}) GROUP BY ALL)
     USING (patron_id)
WHERE {_IS_ELIGIBLE}
"""

_NOTICES_SQL = f"""
SELECT patron_id, expiry_date, email AS recipient,
       'It''s time to renew your library card' AS subject,
       concat(first_name, ' ', last_name) AS full_name,
       'Dear ' || full_name || ', your library card will expire on ' || expiration_text || '.'
           AS body_text,
       '<p>Dear ' || full_name.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                              .replace('"', '&quot;').replace('''', '&#x27;')
           || ',<br>your library card will expire on ' || expiration_text || '.</p>' AS body_html
FROM ({_CARDS_SQL}) WHERE is_reachable
"""

EXPIRING_PATRONS_SQL = f"""
SELECT first_name, last_name, email, expiration_text, patron_id
FROM ({_CARDS_SQL}) WHERE {_IS_DUE} AND name_count > 0 AND has_field
"""

EXPIRY_NOTICE_OUTBOX_SQL = f"""
SELECT patron_id, recipient, subject, body_text, body_html FROM ({_NOTICES_SQL}) WHERE {_IS_DUE}
"""

EXPIRY_NOTICE_BACKFILL_SQL = f"""
SELECT patron_id, expiry_date - 30 AS run_date, recipient, body_text,
       if(run_date IN (DATE '2024-01-22', DATE '2024-01-25'), 'daily', 'backfill') AS written_by
FROM ({_NOTICES_SQL}) WHERE run_date BETWEEN DATE '2024-01-20' AND DATE '2024-01-30'
"""

EXPIRING_PATRONS_LEFT_OUT_SQL = f"""
SELECT patron_id, ptype_code,
       if(name_count = 0, 'no_name', if(has_field, 'blank_email', 'no_email_field')) AS reason,
       (SELECT count(*) FROM checkout WHERE patron_record_id = patron_id) AS loan_count,
       (SELECT count(*) FROM hold_request WHERE patron_record_id = patron_id) AS hold_count
FROM ({_CARDS_SQL}) WHERE {_IS_DUE} AND NOT is_reachable
"""

EXPIRY_CALENDAR_SQL = f"""
SELECT expiry_date - 30 AS notice_date, ptype_code, count(*) AS patrons,
       count(*) FILTER (is_reachable) AS reachable
FROM ({_CARDS_SQL}) WHERE notice_date >= DATE '2024-01-30' GROUP BY ALL
"""

RECIPIENT_LISTS_SQL = rf"""
WITH pieces AS (
    SELECT patron_id, unnest(regexp_extract_all(email, '[^, \t\n\v\f\r]+')) AS piece
    FROM ({_EMAILS_SQL})
), rated AS (
    SELECT DISTINCT *, piece LIKE '_%@%_' AND piece NOT LIKE '%@%@%' AS is_address FROM pieces
)
SELECT patron_id, string_agg(piece, ', ' ORDER BY piece) FILTER (is_address) AS recipients,
       count(*) FILTER (is_address) AS address_count,
       count(*) FILTER (NOT is_address) AS other_count
FROM ({_PATRONS_SQL}) SEMI JOIN ({_EMAILS_SQL}) USING (patron_id) LEFT JOIN rated USING (patron_id)
GROUP BY patron_id
"""

_CARDS_WITH_EXPIRY_SQL = (
    f"SELECT * FROM ({_PATRONS_SQL}) WHERE {_IS_ELIGIBLE} AND expiry_date IS NOT NULL"
)

ELIGIBLE_PATRONS_SQL = (
    f"SELECT patron_id, ptype_code FROM ({_PATRONS_SQL}) WHERE {_IS_ELIGIBLE}"
)

CARDS_DUE_SQL = (
    f"SELECT patron_id, expiry_date FROM ({_CARDS_WITH_EXPIRY_SQL}) WHERE {_IS_DUE}"
)

REMINDER_DATES_SQL = f"""
SELECT patron_id, expiry_date, expiry_date - 30 AS run_date FROM ({_CARDS_WITH_EXPIRY_SQL})
"""

EXPIRY_TEXTS_SQL = f"SELECT patron_id, expiration_text FROM ({_CARDS_WITH_EXPIRY_SQL})"

NOTICE_NAMES_SQL = f"""
SELECT patron_id, first_name, last_name, email FROM ({_CARDS_SQL}) WHERE expiry_date IS NOT NULL
"""

PATRON_EMAILS_SQL = (
    f"SELECT * FROM ({_EMAILS_SQL}) JOIN ({ELIGIBLE_PATRONS_SQL}) USING (patron_id)"
)

EMAIL_HEADER_LINES_SQL = rf"""
SELECT *, email.regexp_replace('[ \t\n\v\f\r]+', ' ', 'g').trim(' ').replace(' ', ', ')
          AS recipients
FROM ({_EMAILS_SQL})
"""

COMING_NOTICES_SQL = f"""
SELECT patron_id, expiry_date - 30 AS run_date, body_text, body_html
FROM ({_NOTICES_SQL}) WHERE run_date >= DATE '2024-01-30'
"""
