SELECT o.message_id, o.username, o.recipient, o.created_at,
       count(r.receipt_id) AS receipts,
       count(*) FILTER (r.status = 'delivered') > 0 AS delivered,
       min(r.reported_at) FILTER (r.status = 'delivered') AS delivered_at,
       (SELECT status FROM delivery_receipts l WHERE l.message_id = o.message_id
        ORDER BY reported_at DESC NULLS LAST, receipt_id DESC LIMIT 1) AS last_status
FROM notification_outbox o LEFT JOIN delivery_receipts r USING (message_id)
GROUP BY o.message_id, o.username, o.recipient, o.created_at
