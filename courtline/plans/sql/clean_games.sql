SELECT game_id, league_id, season, round_no, game_ts, home_team, away_team, venue, attendance, status, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) rn FROM games) WHERE rn = 1
