-- Postcodes and terminated postcodes per area.
SELECT oa21cd, COUNT(*) AS n_postcodes, COUNT(terminated) AS n_terminated FROM postcodes GROUP BY oa21cd
