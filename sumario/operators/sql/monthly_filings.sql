-- Incoming filings per unit and month text.
WITH {{incoming}}
SELECT db, unidad, left(febo, 6) AS mes, count(*)::BIGINT AS total FROM incoming GROUP BY ALL
