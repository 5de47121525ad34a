WITH clean AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team, player_id ORDER BY ingested_at DESC) AS rn FROM boxscores) WHERE rn = 1),
tg AS (SELECT game_id, team, any_value(season) AS season,
         sum(coalesce(fgm2,0)) fgm2, sum(coalesce(fga2,0)) fga2, sum(coalesce(fgm3,0)) fgm3, sum(coalesce(fga3,0)) fga3,
         sum(coalesce(ftm,0)) ftm, sum(coalesce(fta,0)) fta, sum(coalesce(oreb,0)) oreb, sum(coalesce(dreb,0)) dreb,
         sum(coalesce(tov,0)) tov, sum(coalesce(pts,0)) pts,
         count(*) FILTER (WHERE player_id <> 'TEAM' AND
           (coalesce(pts,0) >= 10)::INT + (coalesce(reb,0) >= 10)::INT + (coalesce(ast,0) >= 10)::INT
           + (coalesce(stl,0) >= 10)::INT + (coalesce(blk,0) >= 10)::INT >= 2) AS dd
       FROM clean GROUP BY game_id, team),
paired AS (SELECT a.*, b.dreb AS opp_dreb FROM tg a JOIN tg b ON a.game_id = b.game_id AND a.team <> b.team)
SELECT season, team,
  (sum(fgm2 + fgm3) + 0.5 * sum(fgm3)) / nullif(sum(fga2 + fga3), 0) AS efg,
  sum(tov) / nullif(sum(fga2 + fga3) + 0.44 * sum(fta) + sum(tov), 0) AS tov_rate,
  sum(oreb)::DOUBLE / nullif(sum(oreb) + sum(opp_dreb), 0) AS oreb_rate,
  sum(fta)::DOUBLE / nullif(sum(fga2 + fga3), 0) AS ft_rate,
  2 * sum(fgm2)::DOUBLE / nullif(sum(pts), 0) AS share2,
  3 * sum(fgm3)::DOUBLE / nullif(sum(pts), 0) AS share3,
  sum(ftm)::DOUBLE / nullif(sum(pts), 0) AS share_ft,
  sum(dd)::BIGINT AS double_doubles
FROM paired GROUP BY season, team
