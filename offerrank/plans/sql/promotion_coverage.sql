WITH members AS (
    SELECT company, group_id, item_id, COUNT(*) AS n FROM item_group_members GROUP BY ALL)
SELECT m.company, m.group_id, SUM(m.n)::BIGINT AS member_rows, COUNT(*) AS items,
       (SUM(m.n) - COUNT(*))::BIGINT AS repeated_rows,
       COUNT(*) FILTER (WHERE i.item_id IS NULL) AS missing_items,
       COUNT(*) FILTER (WHERE i.item_id IS NOT NULL AND i.category IS NULL) AS uncategorised
FROM members m LEFT JOIN inventory_items i ON i.item_id = m.item_id
GROUP BY m.company, m.group_id
