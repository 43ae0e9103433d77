SELECT uid, uname, phone, balance FROM riders
