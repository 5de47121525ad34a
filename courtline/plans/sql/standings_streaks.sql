WITH clean AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team, player_id ORDER BY ingested_at DESC) AS rn FROM boxscores) WHERE rn = 1),
s AS (SELECT game_id, max(season) season, max(round_no) round_no,
  max(CASE WHEN is_home THEN team END) home_team, max(CASE WHEN NOT is_home THEN team END) away_team,
  sum(CASE WHEN is_home THEN coalesce(pts,0) END)::BIGINT home_pts, sum(CASE WHEN NOT is_home THEN coalesce(pts,0) END)::BIGINT away_pts
  FROM clean GROUP BY game_id),
res AS (SELECT * FROM s WHERE home_team IS NOT NULL AND away_team IS NOT NULL),
sides AS (SELECT game_id, season, round_no, home_team AS team, home_pts - away_pts AS diff FROM res
          UNION ALL SELECT game_id, season, round_no, away_team, away_pts - home_pts FROM res),
seq AS (SELECT season, team, round_no, game_id,
          CASE WHEN diff > 0 THEN 'W' WHEN diff < 0 THEN 'L' ELSE 'D' END AS r,
          row_number() OVER (PARTITION BY season, team ORDER BY round_no, game_id) AS i FROM sides),
starts AS (SELECT *, CASE WHEN r = lag(r) OVER (PARTITION BY season, team ORDER BY i) THEN 0 ELSE 1 END AS new_run FROM seq),
runs AS (SELECT *, sum(new_run) OVER (PARTITION BY season, team ORDER BY i) AS run_id FROM starts),
lens AS (SELECT season, team, run_id, any_value(r) AS r, count(*) AS len, max(i) AS last_i FROM runs GROUP BY season, team, run_id),
latest AS (SELECT season, team, r, len FROM (
             SELECT *, row_number() OVER (PARTITION BY season, team ORDER BY last_i DESC) AS k FROM lens) WHERE k = 1)
SELECT l.season, l.team,
  coalesce(max(lens.len) FILTER (WHERE lens.r = 'W'), 0)::BIGINT AS longest_win,
  coalesce(max(lens.len) FILTER (WHERE lens.r = 'L'), 0)::BIGINT AS longest_loss,
  l.r AS current_type, (CASE WHEN l.r = 'D' THEN 0 ELSE l.len END)::BIGINT AS current_len
FROM latest l JOIN lens USING (season, team)
GROUP BY l.season, l.team, l.r, l.len
