WITH
-- include: u = universe
SELECT index_name, position, symbol FROM u WHERE position <= 500
