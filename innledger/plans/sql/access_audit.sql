SELECT seq, db_account, db_action, db_object,
       ifnull(verb IS NOT NULL AND target IS NOT NULL AND (
           CASE who
               WHEN 'admin' THEN true
               WHEN 'manager' THEN verb IN ('select', 'execute')
                   OR verb IN ('insert', 'update', 'delete')
                       AND target IN ('room', 'room_type', 'hall', 'menu_item')
               WHEN 'reception' THEN verb IN ('select', 'insert', 'update')
                       AND target IN ('guest', 'reservation', 'hall_event')
                   OR verb IN ('select', 'insert', 'delete')
                       AND target IN ('reservation_room', 'staff_event')
                   OR verb = 'select' AND target IN (
                       'room', 'room_type', 'hall', 'staff', 'guest_bill', 'room_availability')
                   OR verb = 'execute'
                       AND target IN ('create_reservation', 'check_out', 'room_is_available')
               WHEN 'restaurant' THEN verb IN ('select', 'insert', 'update')
                       AND target IN ('dining_order', 'order_item')
                   OR verb = 'delete' AND target = 'order_item'
                   OR verb = 'select' AND target IN ('menu_item', 'reservation', 'guest')
               WHEN 'accounts' THEN verb = 'execute' AND target = 'record_payment'
                   OR verb = 'select' AND target IN (
                       'invoice', 'payment', 'guest', 'guest_bill', 'event_bill', 'outstanding_invoices')
           END
           OR who IN ('manager', 'reception', 'restaurant', 'accounts', 'login')
               AND verb IN ('select', 'update') AND target = 'app_user'
       ), false) AS allowed
FROM (SELECT *, lower(db_account) AS who, lower(db_action) AS verb, lower(db_object) AS target
      FROM desk_calls)
