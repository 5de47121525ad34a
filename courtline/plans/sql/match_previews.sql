WITH clean AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team, player_id ORDER BY ingested_at DESC) AS rn FROM boxscores) WHERE rn = 1),
g AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) rn FROM games) WHERE rn = 1),
s AS (SELECT game_id, max(season) season, max(CASE WHEN is_home THEN team END) home, max(CASE WHEN NOT is_home THEN team END) away,
  sum(CASE WHEN is_home THEN coalesce(pts, 0) END)::BIGINT hp, sum(CASE WHEN NOT is_home THEN coalesce(pts, 0) END)::BIGINT ap FROM clean GROUP BY game_id),
r AS (SELECT s.*, league_id, game_ts, hp - ap AS margin FROM s JOIN g USING (game_id) WHERE home IS NOT NULL AND away IS NOT NULL AND league_id IS NOT NULL),
one AS (SELECT game_id, league_id, season, game_ts, home AS team, margin AS diff FROM r UNION ALL SELECT game_id, league_id, season, game_ts, away, -margin FROM r),
asked AS (SELECT DISTINCT league_id, season, game_ts AS t FROM g),
standing AS (SELECT a.league_id, a.season, a.t, o.team, count(*) played, count(*) FILTER (diff > 0) won, count(*) FILTER (diff < 0) lost, sum(diff)::BIGINT point_diff,
    list(CASE WHEN diff > 0 THEN 'W' WHEN diff < 0 THEN 'L' ELSE 'D' END ORDER BY o.game_ts DESC, o.game_id DESC)[1:5] last5, max(o.game_ts) latest
  FROM asked a JOIN one o ON o.league_id = a.league_id AND o.season = a.season AND o.game_ts < a.t GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY league_id, season, t ORDER BY won DESC, point_diff DESC, team) AS position FROM standing),
sides AS (SELECT *, TRUE AS is_home, home_team AS team, away_team AS opponent FROM g UNION ALL SELECT *, FALSE, away_team, home_team FROM g)
SELECT game_id, is_home, x.league_id, x.season, round_no, game_ts, status, x.team, opponent, position, coalesce(played, 0) played, coalesce(won, 0) won,
  coalesce(lost, 0) lost, coalesce(point_diff, 0) point_diff, coalesce(last5, []) last5, (epoch_us(game_ts) - epoch_us(latest)) // 86400000000 AS rest_days
FROM sides x LEFT JOIN placed p ON p.league_id = x.league_id AND p.season = x.season AND p.t = x.game_ts AND p.team = x.team
