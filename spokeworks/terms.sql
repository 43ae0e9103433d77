-- Terms that the statements in the sql folders share.
WITH
-- Every text that is a valid time or amount, with its value.
valid_times AS (
    SELECT text, try_strptime(text, '%Y/%m/%d-%H:%M:%S') AS ts
    FROM (SELECT start_t AS text FROM trip_records UNION SELECT end_t FROM trip_records
          UNION SELECT unnest(string_split(regexp_replace(line, '\r$', ''), ';')) FROM file_lines WHERE feed = 'record')
    WHERE regexp_full_match(text, '[1-9]\d{3}/\d\d?/\d\d?-([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
),
valid_amounts AS (
    SELECT text, CAST(regexp_extract(text, '-?\d+(\.\d{1,3})?') AS DECIMAL(18, 2)) AS amount
    FROM (SELECT balance AS text FROM user_info UNION SELECT balance FROM user_updates
          UNION SELECT cell FROM roster_cells WHERE col_no = 6
          UNION SELECT split_part(regexp_replace(line, '\r$', ''), ';', 4)[:255] FROM file_lines WHERE feed = 'user')
    WHERE regexp_full_match(text, ' *[+-]?\d{1,15}(\.\d+)? *')
),
-- All reported rows, typed and priced; then the first per key, and those with a known length.
reports AS (
    SELECT r.*, s.ts AS start_ts, e.ts AS end_ts,
        CASE WHEN e.ts >= s.ts THEN date_diff('second', s.ts, e.ts) END AS seconds,
        seconds // 60 AS minutes,
        CASE WHEN minutes <= 30 THEN 1 WHEN minutes <= 60 THEN 2 WHEN minutes <= 90 THEN 3 WHEN minutes > 90 THEN 4 END AS charge
    FROM trip_records r LEFT JOIN valid_times s ON s.text = r.start_t LEFT JOIN valid_times e ON e.text = r.end_t
),
keyed_reports AS (SELECT * FROM reports WHERE bid IS NOT NULL AND uid IS NOT NULL AND start_t IS NOT NULL),
trips AS (SELECT * FROM keyed_reports QUALIFY row_number() OVER (PARTITION BY bid, uid, start_t ORDER BY seq) = 1),
trips_by_delivery AS (
    SELECT *, delivered_on >= DATE '2024-04-01' AS is_later FROM keyed_reports
    QUALIFY row_number() OVER (PARTITION BY bid, uid, start_t ORDER BY is_later, seq) = 1
),
rides AS (SELECT * FROM trips WHERE seconds IS NOT NULL),
evening_trips AS (SELECT * FROM trips WHERE dest IS NOT NULL AND hour(end_ts) >= 18),
homes AS (
    SELECT uid, dest AS location, count(*) AS location_trips FROM evening_trips GROUP BY uid, dest
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY count(*) DESC, dest) = 1
),
repair AS (
    SELECT DISTINCT bid, dest AS last_location, end_ts AS last_end, (sum(minutes) OVER (PARTITION BY bid))::BIGINT AS used_time
    FROM trips QUALIFY end_ts = max(end_ts) OVER (PARTITION BY bid)
),
-- The first registration of each rider, as text and with a typed balance.
registrations AS (
    SELECT uid, uname, phone, balance FROM user_info WHERE uid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY seq) = 1
),
riders AS (SELECT uid, uname, phone, amount AS balance FROM registrations r LEFT JOIN valid_amounts ON text = r.balance),
rider_updates AS (SELECT DISTINCT u.*, amount FROM user_updates u LEFT JOIN valid_amounts ON text = balance),
priced_rentals AS (
    SELECT *, CASE WHEN end_time >= start_time THEN date_diff('microsecond', start_time, end_time) // 60000000 END AS minutes,
        CASE WHEN minutes <= 30 THEN 1 WHEN minutes <= 60 THEN 2 WHEN minutes <= 90 THEN 3 WHEN minutes > 90 THEN 4 END AS charge
    FROM rentals
),
billable AS (SELECT * FROM priced_rentals WHERE minutes IS NOT NULL),
-- Delivered lines; f holds the fields as a load or an import reads them.
all_lines AS (SELECT feed, file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM file_lines),
filled_lines AS (SELECT * FROM all_lines WHERE line <> ''),
bound_lines AS (
    SELECT *, row_number() OVER (
        PARTITION BY feed, CASE WHEN feed = 'record' THEN [f[1], f[2], f[4]] ELSE [f[1]] END ORDER BY file_name, line_no
    ) = 1 AS wins
    FROM (
        SELECT *, list_transform(range(1, width + 1), lambda i: coalesce(nullif(pieces[i], '\N'), '')[:255]) AS f
        FROM (SELECT *, string_split(line, ';') AS pieces, CASE feed WHEN 'user' THEN 4 WHEN 'record' THEN 6 ELSE 1 END AS width
              FROM filled_lines WHERE feed IN ('user', 'record', 'bike'))
    )
),
delivered_riders AS (
    SELECT f[1] AS uid, f[2] AS uname, f[3] AS phone, f[4] AS balance FROM bound_lines WHERE feed = 'user' AND wins
),
delivered_trips AS (
    SELECT f[1] AS bid, f[2] AS uid, f[3] AS origin, f[4] AS start_t, f[5] AS dest, f[6] AS end_t, file_name
    FROM bound_lines WHERE feed = 'record' AND wins
),
phone_lines AS (
    SELECT *, CASE WHEN rtrim(line, ';') = '' THEN [] ELSE string_split(rtrim(line, ';'), ';') END AS f
    FROM filled_lines WHERE feed = 'phone' QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
),
-- The data rows of all roster sheets.
roster AS (
    SELECT file_name, sheet_no, row_no,
        coalesce(max(cell) FILTER (col_no = 0), '') AS department,
        coalesce(max(cell) FILTER (col_no = 1), '') AS sid,
        coalesce(max(cell) FILTER (col_no = 2), '') AS sname,
        coalesce(max(cell) FILTER (col_no = 3), '') AS ssex,
        coalesce(max(cell) FILTER (col_no = 4), '') AS campus,
        coalesce(max(cell) FILTER (col_no = 5), '') AS dormitory,
        coalesce(max(cell) FILTER (col_no = 6), '') AS price_standard,
        bool_or(col_no NOT BETWEEN 0 AND 6) AS rejected
    FROM roster_cells WHERE cell <> '' GROUP BY file_name, sheet_no, row_no
    QUALIFY row_no > min(row_no) OVER (PARTITION BY file_name, sheet_no)
)
