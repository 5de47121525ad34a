WITH clean AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team, player_id ORDER BY ingested_at DESC) AS rn FROM boxscores) WHERE rn = 1),
timed AS (SELECT *, coalesce(CASE WHEN regexp_matches(trim(minutes), '^([0-9]+):([0-9]{2})(:[0-9]*)?$') THEN CAST(regexp_extract(trim(minutes), '^([0-9]+):', 1) AS DOUBLE) + CAST(regexp_extract(trim(minutes), '^[0-9]+:([0-9]{2})', 1) AS DOUBLE) / 60 END, 0) AS mins FROM clean),
side AS (SELECT game_id, team, sum(mins) AS team_minutes,
           sum(coalesce(fga2,0) + coalesce(fga3,0) - coalesce(oreb,0) + coalesce(tov,0) + 0.44*coalesce(fta,0)) AS team_poss
         FROM timed GROUP BY game_id, team),
g AS (SELECT t.*, coalesce(s.team_poss * t.mins / nullif(s.team_minutes, 0), 0) AS poss
      FROM timed t LEFT JOIN side s USING (game_id, team) WHERE t.player_id <> 'TEAM' AND t.is_playing = 1),
sums AS (SELECT season, player_id, count(*) AS games,
           sum(coalesce(pts,0))::DOUBLE AS pts, sum(coalesce(reb,0))::DOUBLE AS reb, sum(coalesce(ast,0))::DOUBLE AS ast,
           sum(coalesce(stl,0))::DOUBLE AS stl, sum(coalesce(tov,0))::DOUBLE AS tov, sum(coalesce(blk,0))::DOUBLE AS blk,
           sum(coalesce(pir,0))::DOUBLE AS pir, sum(poss) AS poss
         FROM g GROUP BY season, player_id)
SELECT season, player_id, 'PerGame' AS mode, games, pts / games AS pts, reb / games AS reb, ast / games AS ast,
  stl / games AS stl, tov / games AS tov, blk / games AS blk, pir / games AS pir FROM sums
UNION ALL
SELECT season, player_id, 'Accumulated', games, pts, reb, ast, stl, tov, blk, pir FROM sums
UNION ALL
SELECT season, player_id, 'Per100', games, pts * 100 / nullif(poss, 0), reb * 100 / nullif(poss, 0), ast * 100 / nullif(poss, 0),
  stl * 100 / nullif(poss, 0), tov * 100 / nullif(poss, 0), blk * 100 / nullif(poss, 0), pir * 100 / nullif(poss, 0) FROM sums
