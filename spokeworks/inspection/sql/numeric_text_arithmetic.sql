SELECT seq, amount, (amount - 3)::DECIMAL(18, 2)::VARCHAR AS new_balance FROM user_info LEFT JOIN valid_amounts ON text = balance
