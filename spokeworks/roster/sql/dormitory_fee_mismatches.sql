WITH priced AS (
    SELECT *, count(*) OVER (PARTITION BY campus, dormitory, amount) AS alike
    FROM roster JOIN valid_amounts ON text = price_standard WHERE dormitory <> ''
)
SELECT file_name, sheet_no, row_no, sid, campus, dormitory, amount AS fee,
    first_value(amount) OVER (PARTITION BY campus, dormitory ORDER BY alike DESC, amount) AS usual_fee
FROM priced QUALIFY fee <> usual_fee
