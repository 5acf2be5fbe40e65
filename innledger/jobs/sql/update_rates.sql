SELECT m.entry_id, m.kind, m.rate AS old_rate, ifnull(arg_max(amount, seq), m.rate) AS rate,
       count(seq) AS changes, max(seq) AS last_seq
FROM master_list m
LEFT JOIN desk_calls c ON c.entry_id = m.entry_id AND c.kind = 'reprice' AND amount IS NOT NULL
WHERE m.kind IN ('room_type', 'hall', 'menu_item')
GROUP BY m.entry_id, m.kind, m.rate
