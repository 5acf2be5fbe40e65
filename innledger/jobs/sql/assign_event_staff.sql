SELECT staff_id, event_id,
       if(json_exists(form, 'role_on_event'), form ->> 'role_on_event', 'Coordinator') AS role_on_event,
       seq
FROM desk_forms
WHERE kind = 'add_crew' AND form IS NOT NULL AND length(role_on_event) <= 50
  AND staff_id IN (SELECT entry_id FROM master_list WHERE kind = 'staff')
  AND event_id IN (SELECT event_id FROM hall_event)
QUALIFY seq = min(seq) OVER (PARTITION BY staff_id, event_id)
