WITH c AS (SELECT count(*) AS __rows, count(*) - count(COLUMNS(* EXCLUDE (__rows))) FROM (SELECT *, 0 AS __rows FROM boxscores)),
long AS (UNPIVOT c ON COLUMNS(* EXCLUDE (__rows)) INTO NAME column_name VALUE nulls)
SELECT column_name, __rows AS row_count, nulls, round(nulls * 100.0 / __rows, 2)::DOUBLE AS null_pct FROM long WHERE nulls > 0
