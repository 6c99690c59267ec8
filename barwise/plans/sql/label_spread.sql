WITH
-- include: bars
,
-- include: h = horizons input=bars
,
-- include: l = three_class input=h
SELECT symbol, label, count(*)::BIGINT AS n FROM l GROUP BY ALL
