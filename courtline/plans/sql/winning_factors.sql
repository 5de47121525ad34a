WITH clean AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team, player_id ORDER BY ingested_at DESC) AS rn FROM boxscores) WHERE rn = 1),
g AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) rn FROM games) WHERE rn = 1),
s AS (SELECT game_id, max(season) season, max(CASE WHEN is_home THEN team END) home, max(CASE WHEN NOT is_home THEN team END) away,
  sum(CASE WHEN is_home THEN coalesce(pts, 0) END)::BIGINT hp, sum(CASE WHEN NOT is_home THEN coalesce(pts, 0) END)::BIGINT ap FROM clean GROUP BY game_id),
r AS (SELECT s.*, league_id, game_ts, hp - ap AS margin FROM s JOIN g USING (game_id) WHERE home IS NOT NULL AND away IS NOT NULL AND league_id IS NOT NULL),
t AS (SELECT game_id, team, sum(coalesce(fgm2, 0)) + sum(coalesce(fgm3, 0)) fgm, sum(coalesce(fgm3, 0)) m3, sum(coalesce(fga2, 0)) + sum(coalesce(fga3, 0)) fga,
  sum(coalesce(fta, 0)) fta, sum(coalesce(tov, 0)) tov, sum(coalesce(oreb, 0)) oreb, sum(coalesce(dreb, 0)) dreb FROM clean GROUP BY game_id, team),
f AS (SELECT r.league_id, (a.team = r.home) = (r.margin > 0) AS win, round((a.fgm + 0.5 * a.m3) / nullif(a.fga, 0), 8) efg,
    round(a.tov / nullif(a.fga + 0.44 * a.fta + a.tov, 0), 8) tov_rate, round(a.oreb / nullif(a.oreb + b.dreb, 0), 8) oreb_rate, round(a.fta / nullif(a.fga, 0), 8) ft_rate
  FROM r JOIN t a USING (game_id) JOIN t b ON b.game_id = a.game_id AND b.team <> a.team WHERE r.margin <> 0),
v AS (UNPIVOT f ON efg, tov_rate, oreb_rate, ft_rate INTO NAME factor VALUE x),
l AS (SELECT league_id, factor, win, x, 1 + 10 * (rank() OVER (PARTITION BY league_id, factor ORDER BY x) - 1) // count(*) OVER (PARTITION BY league_id, factor) AS level FROM v),
c AS (SELECT league_id, factor, level, count(*) sides, min(x) low, max(x) high, count(*) FILTER (win) w FROM l GROUP BY ALL),
n AS (SELECT *, sum(sides) OVER g AS n, sum(w) OVER g AS wins FROM c WINDOW g AS (PARTITION BY league_id, factor))
SELECT league_id, factor, level, sides, low, high, w / sides AS win_share,
  sum(CASE WHEN w > 0 THEN w / n * ln(w * n / (sides * wins)) ELSE 0 END
    + CASE WHEN sides > w THEN (sides - w) / n * ln((sides - w) * n / (sides * (n - wins))) ELSE 0 END) OVER (PARTITION BY league_id, factor) AS information
FROM n
