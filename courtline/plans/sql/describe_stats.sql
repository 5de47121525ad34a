WITH clean AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team, player_id ORDER BY ingested_at DESC) AS rn FROM boxscores) WHERE rn = 1),
players AS (SELECT * FROM clean WHERE player_id <> 'TEAM'),
series AS (SELECT *,
  CASE WHEN regexp_matches(trim(minutes), '^([0-9]+):([0-9]{2})(:[0-9]*)?$') THEN CAST(regexp_extract(trim(minutes), '^([0-9]+):', 1) AS DOUBLE) + CAST(regexp_extract(trim(minutes), '^[0-9]+:([0-9]{2})', 1) AS DOUBLE) / 60 END AS minutes_dec,
  (coalesce(pts,0) + 0.4*(coalesce(fgm2,0)+coalesce(fgm3,0)) - 0.7*(coalesce(fga2,0)+coalesce(fga3,0)) - 0.4*(coalesce(fta,0)-coalesce(ftm,0)) + 0.7*coalesce(reb,0) + 0.7*coalesce(ast,0) + coalesce(stl,0) + 0.7*coalesce(blk,0) - coalesce(tov,0))::DOUBLE AS game_score
  FROM players),
long AS (
  SELECT season, player_id, column_name, value FROM (
    SELECT season, player_id, pts::DOUBLE AS pts, reb::DOUBLE AS reb, ast::DOUBLE AS ast, stl::DOUBLE AS stl, tov::DOUBLE AS tov,
           blk::DOUBLE AS blk, pir::DOUBLE AS pir, plus_minus::DOUBLE AS plus_minus, minutes_dec, game_score FROM series)
  UNPIVOT (value FOR column_name IN (pts, reb, ast, stl, tov, blk, pir, plus_minus, minutes_dec, game_score)))
SELECT season, player_id, column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM long WHERE value IS NOT NULL GROUP BY season, player_id, column_name
