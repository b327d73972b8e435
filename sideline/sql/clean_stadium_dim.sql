SELECT DISTINCT stadium_name, stadium_type, stadium_location, stadium_open, stadium_close,
    stadium_capacity, stadium_surface
FROM stadium_dim
