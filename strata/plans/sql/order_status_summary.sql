-- Orders, revenue and share per lower-case status.
SELECT status, orders, revenue, orders * 100.0 / SUM(orders) OVER () AS share_pct
FROM (SELECT lower(status) AS status, COUNT(*) AS orders, SUM(amt) AS revenue
      FROM order_facts GROUP BY lower(status)) g
