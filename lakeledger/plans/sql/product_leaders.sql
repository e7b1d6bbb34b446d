WITH named AS (
    SELECT c.product_name, sum(f.quantity * f.unit_price) AS revenue, sum(f.gross_profit) AS profit
    FROM sales_fact f JOIN product_catalog c ON f.product_id = c.product_id
    GROUP BY 1
), ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY revenue DESC) AS top_rank,
              dense_rank() OVER (ORDER BY revenue ASC) AS bottom_rank
    FROM named
)
SELECT product_name, revenue::DECIMAL(38, 2) AS revenue,
       CASE WHEN revenue = 0 THEN 0.0 ELSE profit::DOUBLE / revenue::DOUBLE END AS gross_margin_pct,
       top_rank::INTEGER AS top_rank, bottom_rank::INTEGER AS bottom_rank
FROM ranked WHERE top_rank <= 10 OR bottom_rank <= 10
