SELECT uid, trim(uname, ' ') AS uname, regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
    (balance - 3)::DECIMAL(18, 2) AS balance
FROM riders
