SELECT staff_id,
       CASE WHEN NOT known THEN 'not_found' WHEN named > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
       if(outcome = 'blocked', named, 0) AS blocking_rows,
       if(outcome = 'deleted', duties, 0) AS assignments_deleted,
       if(outcome = 'deleted', login, NULL) AS unlinked_user_id
FROM (
    SELECT DISTINCT staff_id,
           staff_id IN (SELECT entry_id FROM master_list WHERE kind = 'staff') AS known,
           (SELECT count(*) FROM reservation WHERE staff_id = c.staff_id)
               + (SELECT count(*) FROM dining_order WHERE staff_id = c.staff_id) AS named,
           (SELECT count(*) FROM assign_event_staff WHERE staff_id = c.staff_id) AS duties,
           (SELECT user_id FROM create_logins WHERE staff_id = c.staff_id) AS login
    FROM desk_request c WHERE kind = 'drop_staff' AND staff_id IS NOT NULL)
