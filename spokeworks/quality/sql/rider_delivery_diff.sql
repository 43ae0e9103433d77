SELECT d.uid, CASE WHEN r.uid IS NULL THEN 'new' ELSE 'changed' END AS outcome,
    CASE WHEN r.uid IS NOT NULL THEN concat_ws(',',
        CASE WHEN d.uname <> coalesce(r.uname, '')[:255] THEN 'uname' END,
        CASE WHEN d.phone <> coalesce(r.phone, '')[:255] THEN 'phone' END,
        CASE WHEN d.balance <> coalesce(r.balance, '')[:255] THEN 'balance' END) END AS changed_columns
FROM delivered_riders d LEFT JOIN registrations r ON r.uid = d.uid
WHERE changed_columns IS DISTINCT FROM ''
