SELECT rent_id, uid, minutes, charge FROM priced_rentals
