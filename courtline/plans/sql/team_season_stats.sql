WITH clean AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team, player_id ORDER BY ingested_at DESC) AS rn FROM boxscores) WHERE rn = 1),
players AS (SELECT * FROM clean WHERE player_id <> 'TEAM'),
played AS (SELECT * FROM players WHERE NOT coalesce(upper(trim(minutes)) = 'DNP', false)), tg AS (SELECT game_id, team, any_value(season) AS season,
  sum(coalesce(pts,0)) pts, sum(coalesce(reb,0)) reb, sum(coalesce(ast,0)) ast, sum(coalesce(stl,0)) stl, sum(coalesce(tov,0)) tov,
  sum(coalesce(pir,0)) pir, sum(coalesce(fgm2,0)) fgm2, sum(coalesce(fga2,0)) fga2, sum(coalesce(fgm3,0)) fgm3,
  sum(coalesce(fga3,0)) fga3, sum(coalesce(ftm,0)) ftm, sum(coalesce(fta,0)) fta FROM clean GROUP BY game_id, team)
SELECT season, team, count(*) AS games, avg(pts) AS ppg, avg(reb) AS rpg, avg(ast) AS apg, avg(stl) AS spg, avg(tov) AS tpg,
  avg(pir) AS pir_pg, sum(fgm2)::DOUBLE / nullif(sum(fga2), 0) AS fg2_pct, sum(fgm3)::DOUBLE / nullif(sum(fga3), 0) AS fg3_pct,
  sum(ftm)::DOUBLE / nullif(sum(fta), 0) AS ft_pct
FROM tg GROUP BY season, team
