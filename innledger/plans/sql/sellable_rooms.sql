-- Rooms that have a status other than Maintenance.
SELECT * FROM room WHERE lower(status) <> 'maintenance'
