WITH held AS (
    SELECT snapshot_no, customer_id, segment FROM customer_snapshots
    QUALIFY row_number() OVER (PARTITION BY snapshot_no, customer_id ORDER BY extracted_at DESC NULLS LAST, segment NULLS LAST) = 1
), steps AS (
    SELECT s.snapshot_no, min(n.snapshot_no) AS missing_snapshot
    FROM (SELECT DISTINCT snapshot_no FROM customer_snapshots) s JOIN (SELECT DISTINCT snapshot_no FROM customer_snapshots) n ON n.snapshot_no > s.snapshot_no GROUP BY s.snapshot_no
)
SELECT customer_id, snapshot_no AS last_snapshot, missing_snapshot, segment,
       (SELECT sum(quantity * unit_price) FROM sales_fact f WHERE f.customer_id = held.customer_id) AS lifetime_revenue
FROM held JOIN steps USING (snapshot_no)
WHERE NOT EXISTS (SELECT 1 FROM held later WHERE later.customer_id = held.customer_id AND later.snapshot_no = missing_snapshot)
