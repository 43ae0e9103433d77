SELECT bid AS bike, uid AS rider, origin AS from_place, start_t AS started, dest AS to_place, end_t AS ended FROM trips
